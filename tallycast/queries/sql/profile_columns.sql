WITH counted AS (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM $observation_inputs)
SELECT
    column_name,
    CASE
        WHEN column_name = 'date_of_census' THEN 'date'
        WHEN column_name IN ('year', 'month', 'day_of_week', 'is_weekend') THEN 'int'
        WHEN regexp_full_match(column_name, '.*(_id|_in_shelter)') THEN 'bigint'
        ELSE 'double'
    END AS data_type,
    n_rows, non_null
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE non_null)
