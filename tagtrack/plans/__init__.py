"""Queries: each takes (spark, folder of study tables) and returns a DataFrame."""
