"""Reading the raw feeds and writing output tables."""
