"""Forecasts, scores and suggestions learned from the billing history."""
