"""Structured Streaming jobs over the reading log."""
