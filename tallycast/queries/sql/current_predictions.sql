SELECT *, predicted_children_in_shelter - total_children_in_shelter AS error
FROM prediction_log
QUALIFY row_number() OVER (PARTITION BY shelter_id, date_of_census ORDER BY prediction_id DESC) = 1
