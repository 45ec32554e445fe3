UNPIVOT (
    SELECT
        split, label, label - children_lag_1 AS change,
        COLUMNS(* EXCLUDE (shelter_id, date_of_census, split, label))::DOUBLE
    FROM $split_ordered
) ON COLUMNS(* EXCLUDE (split, label, change)) INTO NAME feature VALUE amount
