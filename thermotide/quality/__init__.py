"""Data quality reports for the extracts and the staged series."""
