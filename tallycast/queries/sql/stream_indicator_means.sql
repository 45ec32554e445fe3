SELECT
    city_id,
    reference_year AS join_year,
    avg(amount) FILTER (economic_indicator = 'Metro Personal Income')
        AS metro_personal_income,
    avg(amount) FILTER (economic_indicator = 'Metro Real Gross Product')
        AS metro_real_gross_product,
    avg(amount) FILTER (economic_indicator = 'Metro Wage Rate')
        AS metro_wage_rate,
    avg(amount) FILTER (economic_indicator = 'Natl. Consumer-Price Index')
        AS natl_consumer_price_index,
    count(*) AS n_forecasts
FROM $model_forecasts
GROUP BY city_id, reference_year
