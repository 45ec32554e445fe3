WITH misses AS (SELECT *, abs(error) AS miss FROM $errors_by_run)
SELECT
    a.run_id AS old_run_id, b.run_id AS new_run_id,
    count(*) AS n, avg(a.miss) AS old_mae, avg(b.miss) AS new_mae,
    count(*) FILTER (a.miss < b.miss) AS old_wins,
    count(*) FILTER (a.miss > b.miss) AS new_wins,
    count(*) FILTER (a.miss = b.miss) AS ties
FROM misses a JOIN misses b USING (shelter_id, date_of_census)
WHERE a.run_id < b.run_id
GROUP BY ALL
