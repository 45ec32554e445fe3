SELECT * FROM $scan_json_records WHERE date_of_census = DATE '2025-12-27'
