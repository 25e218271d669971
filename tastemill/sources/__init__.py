"""I/O for delimited text, Parquet tables, saved models and scratch space."""
