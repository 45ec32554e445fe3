WITH made AS (
    SELECT *, date_trunc('month', date_of_census) AS month_start FROM $current_predictions
), widths AS (
    SELECT
        city_id, month_start + INTERVAL 1 MONTH AS month_start, count(*) AS n,
        list(abs(error) ORDER BY abs(error))[(9 * count(*) + 9) // 10] AS half_width
    FROM made WHERE error IS NOT NULL GROUP BY made.city_id, made.month_start
)
SELECT
    shelter_id, date_of_census, predicted_children_in_shelter AS predicted,
    coalesce(n, 0) AS n_past,
    predicted - half_width AS lower_bound,
    predicted + half_width AS upper_bound,
    abs(error) <= half_width AS covered
FROM made LEFT JOIN widths USING (city_id, month_start)
WHERE predicted_children_in_shelter IS NOT NULL
