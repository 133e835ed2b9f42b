"""Forecast daily cash flow from class probabilities and measure forecast error."""
