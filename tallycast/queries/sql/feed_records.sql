-- Every record whose time can be read, whatever its counts.
WITH numbered AS (
    SELECT
        fetch_id, shelter_id, city_id, requested_date, unnest(records) AS record,
        generate_subscripts(records, 1)::INT AS record_no
    FROM $feed_fetches
), timed AS (
    SELECT
        *,
        record ->> 'date_of_census' AS stamp,
        TRY_CAST(if(len(stamp) IN (19, 23), stamp || 'Z', stamp) AS TIMESTAMPTZ) AS instant
    FROM numbered
)
SELECT *, make_timestamp(epoch_us(instant)) AS census_time, census_time::DATE AS date_of_census
FROM timed
WHERE instant IS NOT NULL AND regexp_full_match(
    stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?(Z|[+-]\d\d:\d\d)?')
