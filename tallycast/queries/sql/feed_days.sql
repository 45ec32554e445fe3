SELECT * EXCLUDE (fetch_id, record_no) FROM $newest_feed_records
