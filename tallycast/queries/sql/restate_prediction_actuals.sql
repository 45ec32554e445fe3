SELECT
    shelter_id, date_of_census, predicted_children_in_shelter,
    coalesce(o.total_children_in_shelter, p.total_children_in_shelter) AS total_children_in_shelter,
    p.total_children_in_shelter AS logged_actual,
    o.total_children_in_shelter IS NOT NULL
        AND o.total_children_in_shelter IS DISTINCT FROM p.total_children_in_shelter AS restated
FROM $current_predictions p
LEFT JOIN $observations o USING (shelter_id, date_of_census)
