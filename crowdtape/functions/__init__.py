"""Column expressions for dates, labels, text processing and statistics."""
