WITH series AS (
    SELECT
        city_id AS shelter_id, city_id, date_of_census, count(*) AS n_shelters,
        sum(total_adults_in_shelter)::BIGINT AS total_adults_in_shelter,
        sum(single_adult_men_in_shelter)::BIGINT AS single_adult_men_in_shelter,
        sum(single_adult_women_in_shelter)::BIGINT AS single_adult_women_in_shelter,
        sum(families_with_children_in_shelter)::BIGINT AS families_with_children_in_shelter,
        sum(total_children_in_shelter)::BIGINT AS total_children_in_shelter
    FROM (SELECT * FROM $observations WHERE COLUMNS(*) IS NOT NULL)
    GROUP BY city_id, date_of_census
)
SELECT * EXCLUDE (shelter_id) FROM $series_features
