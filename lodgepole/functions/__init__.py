"""Column expressions: clamps, pricing factors and value normalisation."""
