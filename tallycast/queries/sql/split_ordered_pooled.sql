SELECT
    shelter_id, date_of_census,
    row_number() OVER (ORDER BY date_of_census, shelter_id) - 1 AS position,
    if(position >= count(*) OVER () * 4 // 5, 'test', 'train') AS split,
    total_children_in_shelter::DOUBLE AS label
FROM $build_features
