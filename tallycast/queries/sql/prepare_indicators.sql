SELECT * EXCLUDE (n_forecasts) FROM $stream_indicator_means
