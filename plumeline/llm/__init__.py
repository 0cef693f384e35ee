"""Preparing text for training language models: filtering, linking copies, redaction, tokens, packing."""
