"""Ratings, forecasts and other models trained on historical game data."""
