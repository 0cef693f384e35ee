"""End-to-end jobs over the three mission feeds."""
