WITH days AS (
    SELECT
        city_id, total_children_in_shelter AS children,
        avg(total_children_in_shelter) OVER (PARTITION BY shelter_id) AS level,
        month(date_of_census)::INT AS month, (isodow(date_of_census) - 1)::INT AS day_of_week
    FROM $observations
    WHERE city_id IS NOT NULL AND total_children_in_shelter IS NOT NULL
)
SELECT
    city_id, season, slot,
    count(*) AS n,
    avg(children) AS mean_children,
    CASE WHEN sum(level) > 0 THEN sum(children) / sum(level) END AS seasonal_index
FROM days UNPIVOT (slot FOR season IN (month, day_of_week))
GROUP BY ALL
