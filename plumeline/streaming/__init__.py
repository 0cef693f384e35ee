"""Structured Streaming versions of the typing jobs, for feeds that keep arriving."""
