"""Column expressions for numeric parsing, wall-clock time, JSON and geometry."""
