"""Feature engineering, models and model evaluation."""
