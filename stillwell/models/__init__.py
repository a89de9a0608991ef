"""Spark ML models trained on the cleaned time series."""
