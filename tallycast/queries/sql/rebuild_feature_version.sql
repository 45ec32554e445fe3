WITH first_version AS (
    SELECT shelter_id, date_of_census, [*COLUMNS('_lag_')] AS by_row FROM $build_features
), second_version AS (
    SELECT shelter_id, date_of_census, [*COLUMNS('_lag_')] AS by_day
    FROM (FROM $lag_calendar WHERE COLUMNS(*) IS NOT NULL)
    SEMI JOIN (FROM $join_yearly WHERE COLUMNS(*) IS NOT NULL) USING (shelter_id, date_of_census)
)
SELECT
    shelter_id,
    count(by_row) AS v1_rows,
    count(by_day) AS v2_rows,
    count(*) FILTER (by_day IS NULL) AS only_v1,
    count(*) FILTER (by_row IS NULL) AS only_v2,
    count(*) FILTER (by_row <> by_day) AS changed_rows
FROM first_version FULL JOIN second_version USING (shelter_id, date_of_census)
GROUP BY shelter_id
