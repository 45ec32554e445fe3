SELECT
    shelter_id, weight_percent, next_forecast,
    round_even(next_forecast, 0)::BIGINT AS predicted_children_in_shelter
FROM $smoothing_baseline
