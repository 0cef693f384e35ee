"""Reusable DataFrame operators: keys, checks, extrema, sessions, text, duplicates."""
