SELECT line_id, 'shelter_id' AS column_name, 'missing' AS problem, NULL::VARCHAR AS raw_value
FROM census_export WHERE shelter_id IS NULL
UNION ALL
SELECT line_id, 'date_of_census', 'missing', NULL
FROM census_export WHERE coalesce(trim(date_of_census, ' '), '') = ''
UNION ALL
SELECT line_id, 'date_of_census', 'bad_date', raw_date
FROM $parse_dates WHERE date_of_census IS NULL AND trim(raw_date, ' ') <> ''
UNION ALL
SELECT line_id, column_name, 'bad_number', raw_value
FROM $export_count_cells WHERE cleaned <> '' AND amount IS NULL
