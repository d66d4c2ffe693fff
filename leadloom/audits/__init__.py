"""Data quality audits that detect missing, duplicate or inconsistent data after a fetch, load or rebuild."""
