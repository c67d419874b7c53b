"""Column expressions: numeric helpers, seeded random values and text analysis."""
