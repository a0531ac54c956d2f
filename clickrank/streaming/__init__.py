"""Structured Streaming jobs over session records that arrive over time."""
