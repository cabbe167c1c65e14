"""Column expressions: trip key, wall-clock calendar fields, exact money rounding."""
