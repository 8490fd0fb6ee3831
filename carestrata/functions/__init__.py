"""Column expressions for parsing timestamps, numbers, JSON and references from strings."""
