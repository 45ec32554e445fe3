SELECT
    line_id, shelter_id, city_id, nullif(COLUMNS('date_of_census|.*_in_shelter'), '') AS '\0',
    NULL::VARCHAR AS ragged_line
FROM $select_columns
