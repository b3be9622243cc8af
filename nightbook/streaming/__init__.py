"""Structured Streaming versions of the load jobs, for data that arrives throughout the day."""
