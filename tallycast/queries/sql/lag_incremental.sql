WITH missed AS $missed_days, series AS (FROM $observations UNION ALL FROM missed)
SELECT shelter_id, date_of_census, COLUMNS('_lag_')
FROM $series_inputs SEMI JOIN missed USING (shelter_id, date_of_census)
