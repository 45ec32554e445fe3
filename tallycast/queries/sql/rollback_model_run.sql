WITH standing AS (
    SELECT * FROM prediction_log
    WHERE run_id IS NULL OR run_id <> (SELECT max(run_id) FROM prediction_log)
    QUALIFY row_number() OVER (
        PARTITION BY shelter_id, date_of_census ORDER BY prediction_id DESC) = 1
)
SELECT
    shelter_id, date_of_census,
    CASE
        WHEN s.prediction_id IS NULL THEN 'deleted'
        WHEN s.prediction_id = c.prediction_id THEN 'kept'
        ELSE 'restored'
    END AS action,
    s.prediction_id, s.run_id, s.predicted_children_in_shelter, s.total_children_in_shelter
FROM $current_predictions c LEFT JOIN standing s USING (shelter_id, date_of_census)
