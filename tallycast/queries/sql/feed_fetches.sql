-- "records" is null unless the call succeeded and its payload is an array of objects.
WITH arrays AS (
    SELECT DISTINCT
        *,
        CASE WHEN http_status = 200 AND json_type(TRY_CAST(payload AS JSON)) = 'ARRAY'
            THEN json_extract(TRY_CAST(payload AS JSON), '$[*]') END AS elements
    FROM census_feed
)
SELECT
    *,
    CASE WHEN len([e FOR e IN elements IF json_type(e) IS DISTINCT FROM 'OBJECT']) = 0
        THEN elements END AS records
FROM arrays
