WITH observed AS (
    SELECT shelter_id, date_of_census, true AS seen FROM $observations
), predicted AS (
    SELECT shelter_id, date_of_census, min(written_at)::DATE AS written_on
    FROM prediction_log WHERE predicted_children_in_shelter IS NOT NULL GROUP BY ALL
)
SELECT
    shelter_id, date_trunc('month', date_of_census)::DATE AS month_start,
    count(seen) AS observed_days,
    count(written_on) AS predicted_days,
    count(seen) FILTER (written_on IS NULL) AS unpredicted_days,
    count(*) FILTER (written_on > date_of_census + 1) AS late_days
FROM observed FULL JOIN predicted USING (shelter_id, date_of_census)
GROUP BY ALL
