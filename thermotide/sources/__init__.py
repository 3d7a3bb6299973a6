"""Readers and writers for input tables, CSV files, the lake and the warehouse."""
