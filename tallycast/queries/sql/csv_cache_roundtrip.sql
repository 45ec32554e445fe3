SELECT * FROM $prepare_indicators
