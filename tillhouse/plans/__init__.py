"""Predefined jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory holds the tables of ``tillhouse.schemas`` as ``<name>.parquet``. It is never
modified: jobs write to a working warehouse in the cluster's shared directory.
"""
