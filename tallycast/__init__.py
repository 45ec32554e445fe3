"""Daily head-count features, forecasts and accuracy reports on Apache Spark."""

__version__ = "0.2.0"
