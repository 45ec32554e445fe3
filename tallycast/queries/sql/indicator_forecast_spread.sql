WITH usable AS (
    SELECT *, min(published_on) OVER w AS earliest, max(published_on) OVER w AS latest
    FROM $cleaned_forecasts
    WHERE COLUMNS(['amount', 'city_id', 'reference_year', 'economic_indicator']) IS NOT NULL
    WINDOW w AS (PARTITION BY city_id, reference_year, economic_indicator)
)
SELECT
    city_id, reference_year, economic_indicator,
    count(*) AS n_values,
    avg(amount) AS mean_value,
    min(amount) AS min_value,
    max(amount) AS max_value,
    avg(amount) FILTER (published_on = earliest) AS first_release,
    avg(amount) FILTER (published_on = latest) AS latest_release
FROM usable
GROUP BY ALL
