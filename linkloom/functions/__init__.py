"""Column expressions for text, integers, UTC dates, arrays and sketches."""
