SELECT shelter_id, date_of_census, is_weekend FROM $observation_inputs
