SELECT
    city_id,
    (row_number() OVER (
        PARTITION BY city_id ORDER BY abs(error) DESC, date_of_census, shelter_id))::INT AS rank,
    shelter_id, date_of_census,
    predicted_children_in_shelter AS predicted, total_children_in_shelter AS actual, error
FROM $current_predictions
WHERE city_id IS NOT NULL AND error IS NOT NULL
QUALIFY rank <= 5
