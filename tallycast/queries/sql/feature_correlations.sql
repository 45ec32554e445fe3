SELECT
    feature,
    count(amount) AS n,
    CASE WHEN min(amount) < max(amount) AND min(label) < max(label)
        THEN corr(amount, label) END AS with_level,
    CASE WHEN min(amount) < max(amount) AND min(change) < max(change)
        THEN corr(amount, change) END AS with_change
FROM unnest([
    'metro_personal_income',
    'metro_real_gross_product',
    'metro_wage_rate',
    'natl_consumer_price_index',
    'year', 'month', 'day_of_week', 'is_weekend',
    'children_lag_1',
    'children_lag_7',
    'total_adults_in_shelter_lag_1',
    'single_adult_men_in_shelter_lag_1',
    'single_adult_women_in_shelter_lag_1',
    'families_with_children_in_shelter_lag_1'
]) inputs (feature)
LEFT JOIN $input_values USING (feature)
GROUP BY feature
