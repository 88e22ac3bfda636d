"""Data quality checks for API traffic, feeds and stored tables."""
