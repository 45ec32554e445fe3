SELECT city_id, reference_year, economic_indicator, forecast_value, published_on, amount
FROM $cleaned_forecasts
