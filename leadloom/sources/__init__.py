"""Readers for registries, landed API responses and archived files, plus the fetcher that lands the responses."""
