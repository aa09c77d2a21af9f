"""Column expressions: dates, numbers, text and nested records."""
