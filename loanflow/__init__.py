"""Forecast first-instalment loan repayments with Spark."""

__version__ = "0.1.0"
