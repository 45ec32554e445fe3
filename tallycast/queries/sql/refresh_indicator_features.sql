WITH earlier_forecasts AS (
    SELECT * FROM economic_forecasts WHERE published_on IS NULL OR published_on < DATE '2025-10-01'
), stored AS (
    WITH economic_forecasts AS (FROM earlier_forecasts) SELECT * FROM $build_features
), touched AS (
    SELECT * FROM $model_forecasts WHERE published_on >= DATE '2025-10-01'
)
SELECT
    f.shelter_id, f.date_of_census, f.city_id,
    f.metro_personal_income,
    f.metro_real_gross_product,
    f.metro_wage_rate,
    f.natl_consumer_price_index,
    if(stored.shelter_id IS NULL, 'insert', 'update') AS action
FROM $build_features f
SEMI JOIN touched t ON t.city_id = f.city_id AND t.reference_year = f.year
LEFT JOIN stored USING (shelter_id, date_of_census)
