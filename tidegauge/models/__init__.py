"""Forecasting, scoring and behavioural clustering models trained on historical events."""
