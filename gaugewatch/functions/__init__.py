"""Column expressions for numbers, timestamps, statistics, deterministic random values and the JSON wire format."""
