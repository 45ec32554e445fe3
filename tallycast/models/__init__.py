"""Training, persistence, comparison and scoring of forecasting models."""
