"""Column expressions: missing-value tokens, strict casts, dates, names and labels."""
