"""Structured Streaming jobs that maintain tables from the update feeds and landed files."""
