"""Batch jobs for full and incremental loads, marts and dashboard tables."""
