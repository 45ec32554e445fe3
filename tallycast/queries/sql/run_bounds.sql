SELECT DISTINCT
    fetched_at::DATE AS run_date,
    run_date - 1 AS target_day,
    target_day - INTERVAL 12 HOURS AS cutoff,
    target_day - 8 AS history_from
FROM census_feed
