WITH flagged AS (
    SELECT
        *,
        received_at > lag(received_at) OVER (PARTITION BY shelter_id ORDER BY received_at)
            + INTERVAL 48 HOURS AS after_silence
    FROM (SELECT DISTINCT * FROM census_reports WHERE shelter_id IS NOT NULL)
), numbered AS (
    SELECT
        *,
        count(*) FILTER (after_silence) OVER (PARTITION BY shelter_id ORDER BY received_at) AS spell
    FROM flagged
)
SELECT
    shelter_id, min(received_at) AS first_received, max(received_at) AS last_received,
    count(*) AS n_reports, max(date_of_census) AS latest_day
FROM numbered
GROUP BY shelter_id, spell
