"""Column expressions: periods, text search and keys, labels, codes."""
