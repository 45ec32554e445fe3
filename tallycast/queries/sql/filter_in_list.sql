SELECT city_id, reference_year, economic_indicator, forecast_value, published_on
FROM economic_forecasts
WHERE economic_indicator IN (
    'Metro Personal Income', 'Metro Real Gross Product', 'Metro Wage Rate',
    'Natl. Consumer-Price Index', 'Natl. Non-Farm Employment')
