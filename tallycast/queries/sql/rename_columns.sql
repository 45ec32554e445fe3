SELECT
    shelter_id, date_of_census AS date,
    predicted_children_in_shelter AS predicted, total_children_in_shelter AS actual
FROM $current_predictions
