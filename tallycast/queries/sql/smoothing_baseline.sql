WITH RECURSIVE steps AS MATERIALIZED (
    SELECT
        shelter_id, total_children_in_shelter::DOUBLE AS children,
        row_number() OVER (PARTITION BY shelter_id ORDER BY date_of_census) AS step
    FROM $observations
    WHERE total_children_in_shelter IS NOT NULL
), levels AS (
    SELECT
        shelter_id, unnest([20, 50, 80]) AS weight_percent, step, children AS level,
        NULL::DOUBLE AS error
    FROM steps WHERE step = 1
    UNION ALL
    SELECT
        s.shelter_id, weight_percent, s.step, level + weight_percent / 100 * (children - level),
        children - level
    FROM levels l JOIN steps s ON s.shelter_id = l.shelter_id AND s.step = l.step + 1
)
SELECT
    shelter_id, weight_percent, count(*) AS n, arg_max(level, step) AS next_forecast,
    avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM levels
GROUP BY ALL
