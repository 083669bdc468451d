"""Column expressions for parsing raw values, and shared numeric helpers."""
