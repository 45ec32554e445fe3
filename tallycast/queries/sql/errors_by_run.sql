SELECT *, predicted_children_in_shelter - total_children_in_shelter AS error
FROM prediction_log
WHERE run_id IS NOT NULL
QUALIFY error IS NOT NULL AND row_number() OVER (
    PARTITION BY run_id, shelter_id, date_of_census ORDER BY prediction_id DESC) = 1
