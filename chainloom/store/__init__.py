"""Parquet storage with atomic multi-table commits, and scratch space for intermediate results."""
