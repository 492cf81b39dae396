"""Column expressions for row-level business rules, usable in both batch and streaming jobs."""
