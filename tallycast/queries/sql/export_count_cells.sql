SELECT
    line_id, column_name, raw_value,
    trim(replace(replace(raw_value, '"', ''), ',', ''), ' ') AS cleaned,
    CASE WHEN regexp_full_match(cleaned, '-?[0-9]{1,15}(\.[0-9]+)?')
        THEN TRY_CAST(split_part(cleaned, '.', 1) AS BIGINT) END AS amount
FROM census_export UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
    total_adults_in_shelter,
    single_adult_men_in_shelter,
    single_adult_women_in_shelter,
    families_with_children_in_shelter,
    total_children_in_shelter
))
