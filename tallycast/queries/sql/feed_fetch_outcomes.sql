WITH fetches AS (
    SELECT
        requested_date, shelter_id,
        CASE
            WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN records IS NULL THEN 'malformed'
            WHEN len(records) = 0 THEN 'no_records'
            WHEN fetch_id IN (SELECT fetch_id FROM $scan_json_records) THEN 'loaded'
            ELSE 'rejected'
        END AS outcome
    FROM $feed_fetches
)
SELECT
    requested_date,
    count(*) AS n_fetches,
    count(*) FILTER (outcome = 'failed') AS failed,
    count(*) FILTER (outcome = 'malformed') AS malformed,
    count(*) FILTER (outcome = 'no_records') AS no_records,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome = 'loaded') AS loaded,
    count(DISTINCT shelter_id) AS n_shelters,
    n_shelters - count(DISTINCT shelter_id) FILTER (outcome = 'loaded') AS unserved_shelters
FROM fetches
GROUP BY requested_date
