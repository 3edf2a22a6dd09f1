"""I/O for Parquet tables, raw CSV batches, saved results and shared scratch space."""
