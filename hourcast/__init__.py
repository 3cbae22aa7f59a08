"""Prepare, forecast, evaluate and monitor hourly time series on Apache Spark."""

__version__ = "0.1.0"
