"""Structured Streaming jobs that keep a stored result up to date, even with arbitrarily late data."""
