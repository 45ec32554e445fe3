WITH errors AS (
    SELECT city_id, date_trunc('month', date_of_census)::DATE AS month_start, error
    FROM $current_predictions WHERE error IS NOT NULL
), levels AS (
    SELECT 'city_month' AS level, * FROM errors WHERE city_id IS NOT NULL
    UNION ALL SELECT 'city', city_id, NULL, error FROM errors WHERE city_id IS NOT NULL
    UNION ALL SELECT 'month', NULL, month_start, error FROM errors
    UNION ALL SELECT 'all', NULL, NULL, error FROM errors
)
SELECT
    level, city_id, month_start,
    count(*) AS n, avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(pow(error, 2))) AS rmse
FROM levels
GROUP BY ALL
