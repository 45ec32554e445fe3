SELECT
    shelter_id, date_of_census, city_id,
    total_adults_in_shelter,
    single_adult_men_in_shelter,
    single_adult_women_in_shelter,
    families_with_children_in_shelter,
    total_children_in_shelter
FROM $current_reports
