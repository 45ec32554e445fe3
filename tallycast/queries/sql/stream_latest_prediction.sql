SELECT
    shelter_id,
    strftime(date_of_census, '%Y-%m-%d') AS date,
    predicted_children_in_shelter AS predicted_children,
    total_children_in_shelter AS actual_children,
    strftime(written_at, '%Y-%m-%d %H:%M:%S') AS last_updated
FROM prediction_log
QUALIFY row_number() OVER (
    PARTITION BY shelter_id ORDER BY date_of_census DESC, prediction_id DESC) = 1
