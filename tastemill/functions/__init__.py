"""Column expressions, and the small NumPy routines that tasks apply to Arrow batches."""
