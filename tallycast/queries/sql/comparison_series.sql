WITH days AS $rename_columns
SELECT shelter_id, date, 'Predicted' AS type, predicted AS children_count FROM days
UNION ALL
SELECT shelter_id, date, 'Actual', actual FROM days
