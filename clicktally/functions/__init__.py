"""Column expressions for interpreting feed codes and computing sums and ratios."""
