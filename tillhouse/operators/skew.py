"""Helpers that limit task size under row explosion or key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

_SHUFFLE_PARTITIONS_UPPER_BOUND = 2**24
# A hash table of this many narrow rows takes about 200 MB.
ROWS_PER_TASK = 2_000_000


def as_lookup(per_key: DataFrame) -> DataFrame:
    """Prepare a DataFrame just aggregated by a key for a join with data skewed on that key.

    Adaptive query execution splits a hot key only if both sides of the join come directly from a
    shuffle. Aggregated rows are already partitioned by the key and would skip that shuffle. This
    coalesce moves no data, but discards the known output partitioning.
    """
    return per_key.coalesce(_SHUFFLE_PARTITIONS_UPPER_BOUND)


def colocate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Rebalance rows before grouping by a high-cardinality key that is spread across partitions.

    Spark's partial aggregation would otherwise need a hash table entry per row. Rebalancing
    colocates each key's rows first, while still splitting hot keys.
    """
    return as_lookup(rows.hint("rebalance", key))


def estimate_task_count(rows: DataFrame, fanout: str = "1") -> int:
    """Estimate the task count given ``fanout``, a SQL expression for output rows per input row.

    Spark sizes tasks by compressed input bytes and ignores how much the data expands in the task.
    """
    output_rows = rows.selectExpr(f"BIGINT(sum({fanout}))").first()[0] or 0
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        output_rows // ROWS_PER_TASK + 1,
    )


def get_required_task_count(spark: SparkSession, rows: int) -> int | None:
    """Return the task count needed to shuffle this many rows, or None if Spark's default suffices.

    Spark starts from the session's shuffle partitions and may coalesce them to one per core.
    """
    tasks = rows // ROWS_PER_TASK + 1
    cores = spark.sparkContext.defaultParallelism
    if tasks <= min(cores, int(spark.conf.get("spark.sql.shuffle.partitions"))):
        return None
    return max(cores, tasks)


def aggregate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    *aggs: Column,
    tasks: int | None,
    together: Sequence[str] = (),
) -> DataFrame:
    """Compute ``aggs`` per key, using the given number of ``tasks`` or Spark's default.

    Rows are pre-aggregated per input partition so that no single task receives a whole hot key.
    Each aggregate must therefore merge its own results, like a sum aliased to its input column.
    ``together`` is the subset of keys that the next step groups by, reusing the same partitioning.
    """
    if tasks:
        with_split_id = rows.withColumn("_split", spark_partition_id())
        partials = (
            with_split_id.repartition(tasks, *keys, "_split")
            .groupBy(*keys, "_split")
            .agg(*aggs)
        )
        rows = partials.repartition(tasks, *(together or keys))
    return rows.groupBy(*keys).agg(*aggs)
