"""Column expressions: text cleaning, UTC calendar arithmetic, sums and JSON values."""
