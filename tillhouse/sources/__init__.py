"""Readers and writers for Parquet, CSV, databases, raw deliveries and the warehouse."""
