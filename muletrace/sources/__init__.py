"""Readers and writers for input tables, CSV deliveries, Parquet outputs and intermediate results."""
