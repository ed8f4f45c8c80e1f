"""Regression, classification and forecasting jobs run as Spark tasks."""
