"""Stillwell turns raw river-gauge feeds into clean, geolocated, deduplicated time series on Spark."""

__version__ = "0.1.0"
