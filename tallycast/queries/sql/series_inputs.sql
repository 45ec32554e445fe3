-- Reads "series", a table of observations that the enclosing statement defines.
SELECT
    s.*,
    i.metro_personal_income,
    i.metro_real_gross_product,
    i.metro_wage_rate,
    i.natl_consumer_price_index,
    year(date_of_census)::INT AS year,
    month(date_of_census)::INT AS month,
    (isodow(date_of_census) - 1)::INT AS day_of_week,
    (isodow(date_of_census) >= 6)::INT AS is_weekend,
    (lag(total_children_in_shelter, 1) OVER w)::DOUBLE AS children_lag_1,
    (lag(total_children_in_shelter, 7) OVER w)::DOUBLE AS children_lag_7,
    (lag(total_adults_in_shelter) OVER w)::DOUBLE
        AS total_adults_in_shelter_lag_1,
    (lag(single_adult_men_in_shelter) OVER w)::DOUBLE
        AS single_adult_men_in_shelter_lag_1,
    (lag(single_adult_women_in_shelter) OVER w)::DOUBLE
        AS single_adult_women_in_shelter_lag_1,
    (lag(families_with_children_in_shelter) OVER w)::DOUBLE
        AS families_with_children_in_shelter_lag_1
FROM series s
LEFT JOIN $prepare_indicators i ON i.city_id = s.city_id AND i.join_year = year(date_of_census)
WINDOW w AS (PARTITION BY shelter_id ORDER BY date_of_census)
