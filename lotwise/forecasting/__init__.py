"""Occupancy forecasting: feature engineering, training, scoring and model selection."""
