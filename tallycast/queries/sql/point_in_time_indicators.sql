SELECT
    shelter_id, date_of_census, o.city_id,
    avg(amount) FILTER (economic_indicator = 'Metro Personal Income')
        AS metro_personal_income,
    avg(amount) FILTER (economic_indicator = 'Metro Real Gross Product')
        AS metro_real_gross_product,
    avg(amount) FILTER (economic_indicator = 'Metro Wage Rate')
        AS metro_wage_rate,
    avg(amount) FILTER (economic_indicator = 'Natl. Consumer-Price Index')
        AS natl_consumer_price_index,
    count(amount) AS n_forecasts
FROM $observations o
LEFT JOIN $model_forecasts f ON f.city_id = o.city_id
    AND reference_year = year(date_of_census) AND published_on < date_of_census
GROUP BY ALL
