"""Column expressions: scalar functions, aggregates, and functions on series stored as arrays."""
