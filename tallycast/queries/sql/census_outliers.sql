WITH days AS (
    SELECT * FROM $observations WHERE total_children_in_shelter IS NOT NULL
)
SELECT
    d.shelter_id, d.date_of_census, d.total_children_in_shelter,
    median(n.total_children_in_shelter::DOUBLE) AS local_median,
    mad(n.total_children_in_shelter::DOUBLE) AS deviation
FROM days d
JOIN days n ON n.shelter_id = d.shelter_id
    AND n.date_of_census BETWEEN d.date_of_census - 7 AND d.date_of_census + 7
GROUP BY d.shelter_id, d.date_of_census, d.total_children_in_shelter
HAVING count(*) >= 5
    AND abs(d.total_children_in_shelter - local_median) > 6 * greatest(deviation, 1)
