SELECT *
FROM census_reports
WHERE shelter_id IS NOT NULL AND date_of_census IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY shelter_id, date_of_census ORDER BY report_id DESC) = 1
