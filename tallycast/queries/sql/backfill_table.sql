SELECT * EXCLUDE (join_year) FROM $prepare_observations
