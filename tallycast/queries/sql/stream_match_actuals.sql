SELECT DISTINCT
    prediction_id, report_id, shelter_id, date_of_census,
    predicted_children_in_shelter AS predicted,
    r.total_children_in_shelter AS actual,
    predicted - actual AS error
FROM prediction_log JOIN census_reports r USING (shelter_id, date_of_census)
WHERE error IS NOT NULL
    AND received_at BETWEEN written_at - INTERVAL 168 HOURS AND written_at + INTERVAL 168 HOURS
