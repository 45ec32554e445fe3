SELECT
    line_id,
    date_of_census AS raw_date,
    CASE
        WHEN regexp_matches(text, '^0000|/0000') THEN NULL
        WHEN regexp_full_match(text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(text, '%m/%d/%Y')
        WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00\.000)?')
            THEN try_strptime(left(text, 10), '%Y-%m-%d')
    END::DATE AS date_of_census
FROM (SELECT *, trim(date_of_census, ' ') AS text FROM census_export)
