"""Column expressions: time parsing, strict typing and labels."""
