"""Atomic writers for Parquet tables and CSV files."""
