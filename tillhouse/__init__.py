"""An e-commerce data warehouse on Spark: API ingestion, a sales fact table, marts and reports."""

__version__ = "0.1.0"
