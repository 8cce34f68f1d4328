"""Column expressions for row-level business rules, usable in batch and streaming queries."""
