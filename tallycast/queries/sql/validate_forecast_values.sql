WITH expected AS (
    SELECT economic_indicator, unnest(['no_key', 'empty', 'junk', 'ok']) AS status
    FROM unnest([
        'Metro Personal Income', 'Metro Real Gross Product', 'Metro Wage Rate',
        'Natl. Consumer-Price Index', 'Natl. Non-Farm Employment']) labels (economic_indicator)
), graded AS (
    SELECT
        *,
        CASE
            WHEN city_id IS NULL OR reference_year IS NULL THEN 'no_key'
            WHEN coalesce(cleaned, '') = '' THEN 'empty'
            WHEN amount IS NULL THEN 'junk'
            ELSE 'ok'
        END AS status
    FROM $cleaned_forecasts
)
SELECT
    economic_indicator, status,
    count(graded.status) AS n_rows,
    count(DISTINCT city_id) AS n_cities,
    min(forecast_value) FILTER (status = 'junk') AS example
FROM expected LEFT JOIN graded USING (economic_indicator, status)
GROUP BY ALL
