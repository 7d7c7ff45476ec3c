"""Declared schemas, readers and writers for the auction data."""
