WITH days AS $observations
SELECT
    d.shelter_id, d.date_of_census, d.total_children_in_shelter,
    y.total_children_in_shelter::DOUBLE AS children_lag_1,
    w.total_children_in_shelter::DOUBLE AS children_lag_7,
    y.total_adults_in_shelter::DOUBLE AS total_adults_in_shelter_lag_1,
    y.single_adult_men_in_shelter::DOUBLE AS single_adult_men_in_shelter_lag_1,
    y.single_adult_women_in_shelter::DOUBLE AS single_adult_women_in_shelter_lag_1,
    y.families_with_children_in_shelter::DOUBLE AS families_with_children_in_shelter_lag_1
FROM days d
LEFT JOIN days y ON y.shelter_id = d.shelter_id AND y.date_of_census = d.date_of_census - 1
LEFT JOIN days w ON w.shelter_id = d.shelter_id AND w.date_of_census = d.date_of_census - 7
