SELECT
    shelter_id, count(*) AS n, avg(pow(error, 2)) AS mse, sqrt(mse) AS rmse, avg(abs(error)) AS mae
FROM $current_predictions
WHERE error IS NOT NULL
GROUP BY shelter_id
