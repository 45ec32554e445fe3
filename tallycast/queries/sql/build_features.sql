WITH series AS $observations
SELECT * FROM $series_features
