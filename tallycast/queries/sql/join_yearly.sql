SELECT o.*, i.* EXCLUDE (city_id, join_year)
FROM $observations o
LEFT JOIN $prepare_indicators i ON i.city_id = o.city_id AND i.join_year = year(date_of_census)
