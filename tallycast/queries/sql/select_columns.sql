SELECT
    line_id, shelter_id, city_id, date_of_census,
    total_adults_in_shelter,
    single_adult_men_in_shelter,
    single_adult_women_in_shelter,
    families_with_children_in_shelter,
    total_children_in_shelter
FROM census_export
