SELECT shelter_id, date_of_census, day_of_week FROM $observation_inputs
