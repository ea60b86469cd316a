"""Column expressions: dates, numbers and coordinates."""
