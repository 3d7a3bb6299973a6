"""Time-series models: robust trends, shared patterns, forecasts and projections."""
