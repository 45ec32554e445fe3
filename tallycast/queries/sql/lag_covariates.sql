SELECT shelter_id, date_of_census, COLUMNS('adult|families') FROM $observation_inputs
