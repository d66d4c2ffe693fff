"""Sales and advertising reports over the loaded tables."""
