"""Validation and loading of downloaded CSV files, stored in a table with one row per version."""
