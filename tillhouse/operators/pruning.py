"""Prune rows that cannot match a join before they are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

# Approximate upper bound on the number of range ids broadcast, regardless of the key count.
MAX_RANGES = 2**16


def prune_by_key_ranges(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Keep rows whose integer ``key`` is in ``keys``. Nearby keys may pass as false positives.

    Splits the key span into equal-width ranges and drops rows outside the occupied ranges during
    the scan. Works best when keys are few or clustered; in the worst case nothing is pruned.
    ``keys`` is scanned twice, the first time eagerly, so it should be materialized.
    """
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return df.limit(0)
    range_id = expr(f"{key} DIV {(max_key - min_key) // MAX_RANGES + 1}")
    occupied_ranges = broadcast(keys.select(range_id.alias("_range")).distinct())
    in_bounds = df.filter(col(key).between(min_key, max_key))
    return in_bounds.join(occupied_ranges, range_id == col("_range"), "left_semi")
