SELECT shelter_id, date_of_census, total_children_in_shelter, children_lag_1, children_lag_7
FROM $observation_inputs
