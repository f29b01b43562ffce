"""Column expressions for time, exact decimal arithmetic, report parsing and distances."""
