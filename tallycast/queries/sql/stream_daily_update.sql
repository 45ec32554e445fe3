WITH series AS (SELECT * EXCLUDE (change) FROM $upsert_by_key)
SELECT * FROM $series_features
