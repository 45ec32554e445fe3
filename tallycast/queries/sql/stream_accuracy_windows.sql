WITH writes AS (
    SELECT
        run_id, predicted_children_in_shelter - total_children_in_shelter AS error,
        written_at::DATE - unnest(range(7))::INT AS window_start
    FROM (SELECT DISTINCT * FROM prediction_log)
)
SELECT
    run_id, window_start,
    count(*) AS n, avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(pow(error, 2))) AS rmse
FROM writes
WHERE run_id IS NOT NULL AND error IS NOT NULL
GROUP BY ALL
