SELECT *
FROM $cleaned_forecasts
WHERE amount IS NOT NULL AND city_id IS NOT NULL AND reference_year IS NOT NULL
    AND economic_indicator IN (
        'Metro Personal Income', 'Metro Real Gross Product', 'Metro Wage Rate',
        'Natl. Consumer-Price Index')
