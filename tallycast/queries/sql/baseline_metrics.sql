WITH predicted AS (
    SELECT
        *,
        avg(label) FILTER (split = 'train') OVER () AS train_mean,
        avg(label) FILTER (split = 'train') OVER (PARTITION BY shelter_id) AS shelter_mean,
        children_lag_1 AS lag_1,
        children_lag_7 AS lag_7
    FROM $split_ordered
), errors AS (
    SELECT predictor, guess - label AS error
    FROM predicted UNPIVOT (guess FOR predictor IN (lag_1, lag_7, train_mean, shelter_mean))
    WHERE split = 'test'
)
SELECT
    predictor, count(error) AS n,
    avg(error * error) AS mse, sqrt(mse) AS rmse, avg(abs(error)) AS mae
FROM unnest(['lag_1', 'lag_7', 'train_mean', 'shelter_mean']) predictors (predictor)
LEFT JOIN errors USING (predictor)
GROUP BY predictor
