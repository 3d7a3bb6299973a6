"""Exact time series statistics: trends, correlations, baselines and summaries."""
