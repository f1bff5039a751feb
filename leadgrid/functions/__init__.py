"""Column expressions for row-level business rules."""
