WITH earlier AS $build_features, later AS $stream_daily_update, differing AS (
    SELECT COLUMNS('_id|census|in_shelter|_lag_') FROM later
    EXCEPT
    SELECT COLUMNS('_id|census|in_shelter|_lag_') FROM earlier
)
SELECT *, 'insert' AS action FROM later ANTI JOIN earlier USING (shelter_id, date_of_census)
UNION ALL BY NAME
SELECT *, 'update' AS action
FROM later
SEMI JOIN earlier USING (shelter_id, date_of_census)
SEMI JOIN differing USING (shelter_id, date_of_census)
UNION ALL BY NAME
SELECT shelter_id, date_of_census, 'delete' AS action
FROM earlier ANTI JOIN later USING (shelter_id, date_of_census)
