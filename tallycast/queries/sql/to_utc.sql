SELECT fetch_id, record_no, requested_date, census_time, date_of_census
FROM (
    SELECT fetch_id, requested_date, generate_subscripts(records, 1)::INT AS record_no
    FROM $feed_fetches
)
LEFT JOIN $feed_records USING (fetch_id, record_no, requested_date)
