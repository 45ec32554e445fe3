WITH means AS (
    SELECT
        city_id, reference_year, reference_quarter,
        avg(forecast_value) FILTER (economic_indicator = 'Metro Personal Income')
        AS metro_personal_income,
        avg(forecast_value) FILTER (economic_indicator = 'Metro Real Gross Product')
        AS metro_real_gross_product,
        avg(forecast_value) FILTER (economic_indicator = 'Metro Wage Rate')
        AS metro_wage_rate,
        avg(forecast_value) FILTER (economic_indicator = 'Natl. Consumer-Price Index')
        AS natl_consumer_price_index
    FROM quarterly_forecasts
    WHERE isfinite(forecast_value)
    GROUP BY ALL
)
SELECT
    shelter_id, date_of_census, o.city_id, total_children_in_shelter,
    date_trunc('quarter', date_of_census)::DATE AS quarter_start,
    m.* EXCLUDE (city_id, reference_year, reference_quarter)
FROM $observations o
LEFT JOIN means m ON m.city_id = o.city_id
    AND reference_year = year(date_of_census) AND reference_quarter = quarter(date_of_census)
