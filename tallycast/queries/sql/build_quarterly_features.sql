SELECT * FROM (
    SELECT inputs.* REPLACE (
        q.metro_personal_income AS metro_personal_income,
        q.metro_real_gross_product AS metro_real_gross_product,
        q.metro_wage_rate AS metro_wage_rate,
        q.natl_consumer_price_index AS natl_consumer_price_index
    )
    FROM $observation_inputs inputs JOIN $join_quarterly q USING (shelter_id, date_of_census)
)
WHERE COLUMNS(*) IS NOT NULL
