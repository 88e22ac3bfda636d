"""Data sources and sinks: Parquet directories, the warehouse, the API and databases."""
