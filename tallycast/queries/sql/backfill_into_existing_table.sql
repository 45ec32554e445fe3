WITH stored AS $build_features, loaded AS $backfill_feature_table
SELECT *, 'kept' AS origin FROM stored ANTI JOIN loaded USING (shelter_id, date_of_census)
UNION ALL
SELECT *, 'added' FROM loaded ANTI JOIN stored USING (shelter_id, date_of_census)
UNION ALL
SELECT *, 'replaced' FROM loaded SEMI JOIN stored USING (shelter_id, date_of_census)
