WITH newest AS (
    SELECT * FROM $rename_columns QUALIFY date = max(date) OVER (PARTITION BY shelter_id)
)
SELECT
    shelter_id,
    strftime(newest.date, '%Y-%m-%d') AS date,
    if(newest.date IS NULL, 0, predicted) AS predicted_children,
    '2025-12-28 22:00:00' AS last_updated
FROM shelters FULL JOIN newest USING (shelter_id)
