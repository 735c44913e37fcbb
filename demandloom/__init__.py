"""Demand analytics, forecasting and model monitoring for monthly sales panels, on Spark."""

__version__ = "0.1.0"
