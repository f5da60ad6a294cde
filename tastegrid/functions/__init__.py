"""Column expressions: date and catalogue features, seeded random values and error metrics."""
