"""Retail ingestion, data-quality checks and sales analytics on PySpark."""
