"""Data freshness, data quality and job health checks."""
