WITH totals AS (
    SELECT
        city_id, date_of_census, unnest(['day', 'week', 'month']) AS grain,
        sum(predicted_children_in_shelter) AS "Predicted", sum(total_children_in_shelter) AS "Actual"
    FROM $current_predictions
    WHERE city_id IS NOT NULL AND error IS NOT NULL
    GROUP BY city_id, date_of_census
)
SELECT
    city_id, grain, date_trunc(grain, date_of_census)::DATE AS period_start, type,
    count(*) AS n_days, avg(total) AS children_count
FROM totals UNPIVOT (total FOR type IN ("Predicted", "Actual"))
GROUP BY ALL
