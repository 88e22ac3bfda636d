"""Filter and deduplicate feeds, which may contain late, duplicate or null-id records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from tillhouse.operators.merge import get_latest_by_key

# Outside DataFrames, a run is identified by its start time in epoch microseconds. These
# sentinels sort before and after every run.
BEFORE_ALL_RUNS = -(2**63)
AFTER_ALL_RUNS = 2**63 - 1


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate redelivered records by ``record_id``."""
    return feed.dropDuplicates(["record_id"])


def drop_null_ids(feed: DataFrame) -> DataFrame:
    """Drop records with a null product, user or cart ``id``."""
    return feed.filter("id IS NOT NULL")


def get_latest_records(feed: DataFrame) -> DataFrame:
    """Return the latest record for each id, regardless of arrival order."""
    return get_latest_by_key(drop_null_ids(feed), ["id"], ["run_at", "record_id"])


def get_latest_per_run(feed: DataFrame) -> DataFrame:
    """Return the latest record for each id within each run."""
    return get_latest_by_key(drop_null_ids(feed), ["id", "run_at"], ["record_id"])


def get_latest_snapshot(feed: DataFrame) -> DataFrame:
    """Return the rows of the feed's latest run."""
    return feed.filter(col("run_at") == feed.select(F.max("run_at")).scalar())


def collect_runs(df: DataFrame) -> list[int]:
    """Collect the distinct ``run_at`` values as epoch microseconds, in ascending order.

    There are only a few runs a day, so the list grows with time rather than data volume.
    """
    return sorted(
        run for (run,) in df.select(unix_micros("run_at")).distinct().collect()
    )
