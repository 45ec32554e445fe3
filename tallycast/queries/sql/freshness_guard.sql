SELECT
    shelter_id,
    DATE '2025-12-27' AS target_day,
    TIMESTAMP '2025-12-26 12:00:00' AS cutoff,
    DATE '2025-12-19' AS history_from,
    max(date_of_census) AS last_day,
    if(last_day >= cutoff, 'skip', 'load') AS action,
    (target_day - last_day)::INT AS days_behind,
    count(DISTINCT date_of_census) FILTER (date_of_census >= DATE '2025-12-19') AS history_days
FROM shelters FULL JOIN census_reports USING (shelter_id)
WHERE shelter_id IS NOT NULL
GROUP BY shelter_id
