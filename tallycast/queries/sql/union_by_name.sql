SELECT * FROM $observations UNION ALL BY NAME SELECT * FROM $newest_feed_records
