SELECT
    city_id, year(date_of_census)::INT AS join_year, indicator,
    count(*) AS n_observations,
    count(DISTINCT shelter_id) AS n_shelters
FROM $join_yearly UNPIVOT INCLUDE NULLS (amount FOR indicator IN (
    metro_personal_income,
    metro_real_gross_product,
    metro_wage_rate,
    natl_consumer_price_index
))
WHERE city_id IS NOT NULL AND amount IS NULL
GROUP BY ALL
