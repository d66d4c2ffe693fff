"""Incremental CRM and advertising data loads, data quality checks, reports and models on Apache Spark."""

__version__ = "0.1.0"
