-- Reads "series", a table of observations that the enclosing statement defines.
SELECT * FROM $series_inputs WHERE COLUMNS(*) IS NOT NULL
