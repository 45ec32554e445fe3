SELECT 'reports' AS stage, count(*) AS n_rows FROM census_reports
UNION ALL SELECT 'observations', count(*) FROM $observations
UNION ALL SELECT 'features', count(*) FROM $build_features
