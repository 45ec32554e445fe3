SELECT *, row_number() OVER (PARTITION BY shelter_id ORDER BY date) - 1 AS position
FROM $rename_columns
