SELECT
    e.shelter_id, d.date_of_census, e.city_id,
    c.total_adults_in_shelter,
    c.single_adult_men_in_shelter,
    c.single_adult_women_in_shelter,
    c.families_with_children_in_shelter,
    c.total_children_in_shelter,
    year(d.date_of_census)::INT AS join_year
FROM census_export e
JOIN $parse_dates d USING (line_id)
JOIN $cast_counts c USING (line_id)
WHERE line_id NOT IN (SELECT line_id FROM $validate_census_export)
QUALIFY row_number() OVER (PARTITION BY e.shelter_id, d.date_of_census ORDER BY line_id DESC) = 1
