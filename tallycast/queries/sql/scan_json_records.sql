WITH fields AS (
    SELECT
        fetch_id, record_no, shelter_id, city_id, census_time, date_of_census,
        record ->> 'total_adults_in_shelter' AS total_adults_in_shelter,
        record ->> 'single_adult_men_in_shelter' AS single_adult_men_in_shelter,
        record ->> 'single_adult_women_in_shelter' AS single_adult_women_in_shelter,
        record ->> 'families_with_children_in_shelter' AS families_with_children_in_shelter,
        record ->> 'total_children_in_shelter' AS total_children_in_shelter
    FROM $feed_records
), cleaned AS (
    SELECT
        fetch_id, record_no, shelter_id, city_id, census_time, date_of_census,
        coalesce(trim(replace(replace(COLUMNS('.*_in_shelter'), '"', ''), ',', ''), ' '), '')
            AS '\0'
    FROM fields
)
SELECT
    fetch_id, record_no, shelter_id, city_id, census_time, date_of_census,
    TRY_CAST(split_part(COLUMNS('.*_in_shelter'), '.', 1) AS BIGINT) AS '\0'
FROM cleaned
WHERE regexp_full_match(COLUMNS('.*_in_shelter'), '(-?[0-9]{1,15}(\.[0-9]+)?)?')
