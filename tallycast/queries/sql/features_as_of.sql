WITH known_reports AS (
    SELECT * FROM census_reports WHERE received_at < TIMESTAMP '2025-07-01 00:00:00'
), known_forecasts AS (
    SELECT * FROM economic_forecasts WHERE published_on < DATE '2025-07-01'
)
SELECT * FROM (
    WITH census_reports AS (FROM known_reports), economic_forecasts AS (FROM known_forecasts)
    SELECT * FROM $build_features
)
