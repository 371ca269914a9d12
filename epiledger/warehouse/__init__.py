"""Parquet-backed star schema: table definitions, loading and reporting."""
