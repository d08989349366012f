"""Column expressions for splitting delimited lines and for arithmetic on per-class arrays."""
