WITH history AS $scan_table_since, series AS (
    SELECT *
    FROM (FROM history UNION ALL FROM $feed_days WHERE date_of_census = DATE '2025-12-27')
    WHERE shelter_id NOT IN (
        SELECT shelter_id FROM history WHERE date_of_census >= DATE '2025-12-27')
)
SELECT * FROM $series_features WHERE date_of_census = DATE '2025-12-27'
