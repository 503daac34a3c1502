"""Column-level helpers: exact arithmetic, labels and rule cards."""
