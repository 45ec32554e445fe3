WITH series AS (SELECT * EXCLUDE (join_year) FROM $prepare_observations)
SELECT * FROM $series_features
