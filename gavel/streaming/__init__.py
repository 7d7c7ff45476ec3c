"""Structured Streaming jobs over the bid tables."""
