"""Level-wise frequent itemset mining, extending itemsets by one item per pass.

An itemset can be frequent only if removing either of its last two items leaves a frequent one. Each
pass therefore extends only frequent itemsets, within the groups that contain them, with items not
pruned in the previous pass (Zaki, 2000). Support counting is a regular aggregation that can spill,
whereas FP-growth needs each task's tree in memory and its recursion depth grows with group size.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, collect_set, count, sort_array

from tillhouse.operators.skew import as_lookup
from tillhouse.sources.scratch import materialize


def find_frequent_itemsets(
    df: DataFrame, group_col: str, item_col: str, min_count: int, one_in: int
) -> DataFrame:
    """Find all itemsets of two or more items that meet the minimum support.

    An itemset must occur in at least ``min_count`` groups and at least ``1 / one_in`` of all groups.
    Returns the sorted ``items`` and their ``support``. The number of frequent items is at most
    ``one_in`` times the mean number of rows per group, which bounds every collected array.
    """
    memberships = materialize(
        df.selectExpr(f"{group_col} AS group_id", f"{item_col} AS item"), "members"
    )
    group_count = memberships.select("group_id").distinct().count()
    min_support = max(min_count, -(-group_count // one_in))

    frequent_items = (
        memberships.groupBy("item").count().filter(f"count >= {min_support}")
    )
    weighted_groups = (
        memberships.join(as_lookup(frequent_items), "item", "left_semi")
        .groupBy("group_id")
        .agg(sort_array(collect_set("item")).alias("rest"))
        .groupBy("rest")
        .agg(F.min("group_id").alias("group_id"), count("*").alias("weight"))
    )
    prefixes = _filter_extensible(
        weighted_groups.selectExpr("*", "slice(rest, 1, 0) AS items")
    )
    levels = []
    while not levels or not prefixes.isEmpty():
        candidates = _generate_candidates(prefixes)
        supports = candidates.groupBy("items", "item").agg(
            F.sum("weight").alias("support")
        )
        levels.append(
            materialize(supports.filter(f"support >= {min_support}"), "frequent")
        )
        prefixes = _filter_extensible(
            candidates.join(levels[-1], ["items", "item"], "left_semi")
            .groupBy("group_id", "weight", "items")
            .agg(sort_array(collect_list("item")).alias("rest"))
        )
    itemsets = reduce(DataFrame.unionByName, levels)
    return itemsets.selectExpr("concat(items, array(item)) AS items", "support")


def _filter_extensible(prefixes: DataFrame) -> DataFrame:
    return materialize(prefixes.filter("size(rest) > 1"), "holders")


def _generate_candidates(prefixes: DataFrame) -> DataFrame:
    """Extend the ``items`` prefix with each item in ``rest`` and pair it with each later ``item``.

    Candidates are counted and filtered on the fly. Only the frequent ones are materialized.
    """
    exploded = prefixes.selectExpr("*", "posexplode(rest) AS (position, taken)")
    return exploded.selectExpr(
        "group_id",
        "weight",
        "concat(items, array(taken)) AS items",
        "explode(slice(rest, position + 2, size(rest))) AS item",
    )
