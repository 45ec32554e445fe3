SELECT
    shelter_id, date_of_census,
    if(
        row_number() OVER (PARTITION BY shelter_id ORDER BY date_of_census DESC)
            <= (count(*) OVER (PARTITION BY shelter_id) + 4) // 5,
        'test', 'train') AS split,
    total_children_in_shelter::DOUBLE AS label,
    metro_personal_income,
    metro_real_gross_product,
    metro_wage_rate,
    natl_consumer_price_index,
    year, month, day_of_week, is_weekend,
    children_lag_1,
    children_lag_7,
    total_adults_in_shelter_lag_1,
    single_adult_men_in_shelter_lag_1,
    single_adult_women_in_shelter_lag_1,
    families_with_children_in_shelter_lag_1
FROM $build_features
