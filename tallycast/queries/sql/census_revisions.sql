WITH reports AS (
    SELECT DISTINCT *, [*COLUMNS('_in_shelter')] AS counts
    FROM census_reports
    WHERE shelter_id IS NOT NULL AND date_of_census IS NOT NULL
), in_order AS (
    SELECT *, lag(counts) OVER (PARTITION BY shelter_id, date_of_census ORDER BY report_id) AS former
    FROM reports
)
SELECT
    shelter_id, date_of_census,
    count(*) AS n_reports,
    count(*) FILTER (former IS NOT NULL AND former IS DISTINCT FROM counts) AS n_changes,
    first(total_children_in_shelter ORDER BY report_id) AS first_children,
    last(total_children_in_shelter ORDER BY report_id) AS final_children,
    min(received_at) AS first_received,
    max(received_at) AS last_received
FROM in_order
GROUP BY ALL
HAVING count(*) > 1
