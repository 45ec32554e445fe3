SELECT * REPLACE (
    nullif(economic_indicator, '') AS economic_indicator,
    nullif(forecast_value, '') AS forecast_value
)
FROM economic_forecasts
