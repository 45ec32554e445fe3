SELECT shelter_id, date_of_census, year, month FROM $observation_inputs
