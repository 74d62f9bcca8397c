"""Column expressions for dates, exact arithmetic, seeded random values, text and nested types."""
