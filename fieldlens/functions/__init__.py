"""Column expressions: tolerant numeric text and profile JSON."""
