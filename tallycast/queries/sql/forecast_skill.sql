WITH misses AS (
    SELECT
        p.city_id, abs(error) AS model_miss,
        abs(o.total_children_in_shelter - p.total_children_in_shelter) AS naive_miss
    FROM $current_predictions p
    JOIN $observations o ON o.shelter_id = p.shelter_id AND o.date_of_census = p.date_of_census - 1
)
SELECT
    city_id, count(*) AS n, avg(model_miss) AS model_mae, avg(naive_miss) AS naive_mae,
    model_mae / nullif(naive_mae, 0) AS mae_ratio,
    count(*) FILTER (model_miss < naive_miss) AS wins
FROM misses
WHERE COLUMNS(*) IS NOT NULL
GROUP BY city_id
