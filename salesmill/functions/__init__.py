"""Column expressions for parsing cells, dates, numbers and CSV records."""
