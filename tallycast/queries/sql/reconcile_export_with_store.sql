WITH download AS (
    SELECT shelter_id, date_of_census, [*COLUMNS('_in_shelter')] AS fresh FROM $prepare_observations
), history AS (
    SELECT shelter_id, date_of_census, [*COLUMNS('_in_shelter')] AS stored FROM $observations
), matched AS (
    SELECT *, fresh IS NOT NULL AND stored IS NOT NULL AND fresh IS DISTINCT FROM stored AS differs
    FROM download FULL JOIN history USING (shelter_id, date_of_census)
)
SELECT
    shelter_id,
    count(*) FILTER (stored IS NULL) AS only_export,
    count(*) FILTER (fresh IS NULL) AS only_store,
    count(*) FILTER (fresh IS NOT DISTINCT FROM stored) AS equal_days,
    count(*) FILTER (differs) AS differing_days,
    min(date_of_census) FILTER (differs) AS first_difference
FROM matched
GROUP BY shelter_id
