"""Column expressions for cell parsing, local time, series identity and pricing."""
