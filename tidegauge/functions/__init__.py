"""Column expressions for time, arithmetic, formatting and strict parsing."""
