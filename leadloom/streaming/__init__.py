"""Structured Streaming jobs that incrementally update tables as pages and staged rows arrive."""
