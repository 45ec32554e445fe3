SELECT
    prediction_id,
    strftime(date_of_census, '%Y-%m-%d') AS date,
    strftime(written_at, '%Y-%m-%d %H:%M:%S') AS last_updated
FROM prediction_log
