WITH stored AS $observations, fed AS $feed_days
SELECT *, 'unchanged' AS change FROM stored ANTI JOIN fed USING (shelter_id, date_of_census)
UNION ALL
SELECT
    fed.*,
    CASE
        WHEN stored.shelter_id IS NULL THEN 'inserted'
        WHEN fed IS DISTINCT FROM stored THEN 'updated'
        ELSE 'unchanged'
    END
FROM fed LEFT JOIN stored USING (shelter_id, date_of_census)
