"""Column expressions (no DataFrame operations, no shuffles)."""
