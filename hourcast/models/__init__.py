"""Forecasting models and the Spark jobs that fit and apply them."""
