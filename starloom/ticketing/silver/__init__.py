"""Silver layer loads, data quality rules and reconstruction of overwritten history."""
