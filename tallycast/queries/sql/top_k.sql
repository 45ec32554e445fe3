SELECT * FROM $regression_metrics ORDER BY rmse DESC, shelter_id LIMIT 5
