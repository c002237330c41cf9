"""Column expressions for row-level lending rules."""
