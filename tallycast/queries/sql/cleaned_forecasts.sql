SELECT
    *,
    trim(replace(replace(forecast_value, '"', ''), ',', ''), ' ') AS cleaned,
    CASE WHEN regexp_full_match(cleaned, '-?[0-9]{1,15}(\.[0-9]+)?')
        THEN TRY_CAST(cleaned AS DOUBLE) END AS amount
FROM economic_forecasts
