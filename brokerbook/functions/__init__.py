"""Column expressions for exact decimal arithmetic, strict string parsing and trade measures."""
