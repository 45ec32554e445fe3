WITH fates AS (
    SELECT
        shelter_id,
        CASE
            WHEN row_number() OVER (PARTITION BY shelter_id ORDER BY date_of_census) <= 7
                THEN 'warm_up'
            WHEN list_count([*COLUMNS('^(metro|natl)_')]) < 4 THEN 'no_indicator'
        END AS early_fate,
        list_count([*COLUMNS('_in_shelter\z')]) AS counts,
        list_count([*COLUMNS('_lag_')]) AS lags,
        coalesce(early_fate, if(counts < 5, 'null_count', if(lags < 6, 'null_lag', 'kept'))) AS fate
    FROM $observation_inputs
), received AS (
    SELECT shelter_id, count(*) AS report_rows
    FROM census_reports WHERE shelter_id IS NOT NULL GROUP BY shelter_id
)
SELECT
    shelter_id, report_rows,
    count(fate) AS observations,
    count(*) FILTER (fate = 'warm_up') AS warm_up,
    count(*) FILTER (fate = 'no_indicator') AS no_indicator,
    count(*) FILTER (fate = 'null_count') AS null_count,
    count(*) FILTER (fate = 'null_lag') AS null_lag,
    count(*) FILTER (fate = 'kept') AS feature_rows
FROM received LEFT JOIN fates USING (shelter_id)
GROUP BY ALL
