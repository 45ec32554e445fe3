SELECT
    run_id, model_name, model_version, rmse AS registered_rmse, mae AS registered_mae,
    count(error) AS n,
    sqrt(avg(pow(error, 2))) AS live_rmse,
    avg(abs(error)) AS live_mae,
    min(date_of_census) AS first_day,
    max(date_of_census) AS last_day
FROM model_runs LEFT JOIN $errors_by_run USING (run_id)
GROUP BY ALL
