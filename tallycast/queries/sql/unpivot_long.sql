SELECT shelter_id, date_of_census, count_name, head_count
FROM $observations UNPIVOT INCLUDE NULLS (head_count FOR count_name IN (
    total_adults_in_shelter,
    single_adult_men_in_shelter,
    single_adult_women_in_shelter,
    families_with_children_in_shelter,
    total_children_in_shelter
))
