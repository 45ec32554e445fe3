SELECT
    shelter_id, date_of_census, error,
    count(*) OVER w AS n,
    avg(error) OVER w AS bias,
    avg(abs(error)) OVER w AS mae,
    sqrt(avg(pow(error, 2)) OVER w) AS rmse
FROM $current_predictions
WHERE error IS NOT NULL
WINDOW w AS (PARTITION BY shelter_id ORDER BY date_of_census RANGE INTERVAL 27 DAYS PRECEDING)
