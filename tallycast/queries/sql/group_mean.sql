SELECT city_id, reference_year, economic_indicator, avg(amount) AS mean_value
FROM $cleaned_forecasts
WHERE COLUMNS(['amount', 'city_id', 'reference_year', 'economic_indicator']) IS NOT NULL
GROUP BY ALL
