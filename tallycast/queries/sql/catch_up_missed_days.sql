WITH missed AS $missed_days, series AS (FROM $observations UNION ALL FROM missed)
SELECT * FROM $series_features SEMI JOIN missed USING (shelter_id, date_of_census)
