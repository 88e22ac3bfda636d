"""Load jobs: nightly API ingestion, feed merges, the materialized daily mart and exports."""
