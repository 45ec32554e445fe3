SELECT * FROM $sort_by_time WHERE position < 5
