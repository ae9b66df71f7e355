"""Column expressions for timestamps, distances, grids and parsing, plus NumPy geometry helpers for executors."""
