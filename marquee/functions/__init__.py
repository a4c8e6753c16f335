"""Column expressions and ranking helpers."""
