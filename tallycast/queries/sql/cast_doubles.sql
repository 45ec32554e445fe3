SELECT
    line_id,
    max(exact) FILTER (column_name = 'total_adults_in_shelter')
        AS total_adults_in_shelter,
    max(exact) FILTER (column_name = 'single_adult_men_in_shelter')
        AS single_adult_men_in_shelter,
    max(exact) FILTER (column_name = 'single_adult_women_in_shelter')
        AS single_adult_women_in_shelter,
    max(exact) FILTER (column_name = 'families_with_children_in_shelter')
        AS families_with_children_in_shelter,
    max(exact) FILTER (column_name = 'total_children_in_shelter')
        AS total_children_in_shelter
FROM (
    SELECT *, CASE WHEN amount IS NOT NULL THEN TRY_CAST(cleaned AS DOUBLE) END AS exact
    FROM $export_count_cells
)
GROUP BY line_id
