WITH holes AS (
    SELECT
        shelter_id,
        lag(date_of_census) OVER (PARTITION BY shelter_id ORDER BY date_of_census) + 1 AS gap_start,
        date_of_census - 1 AS gap_end
    FROM $observations
    QUALIFY gap_start <= gap_end
)
SELECT
    h.shelter_id, gap_start, gap_end,
    (gap_end - gap_start + 1)::INT AS missing_days,
    count(date_of_census)::INT AS fillable_days
FROM holes h
LEFT JOIN $feed_days f
    ON f.shelter_id = h.shelter_id AND date_of_census BETWEEN gap_start AND gap_end
GROUP BY ALL
