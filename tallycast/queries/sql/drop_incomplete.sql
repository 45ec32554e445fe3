SELECT * FROM $observations SEMI JOIN $build_features USING (shelter_id, date_of_census)
