"""Exact co-occurrence counts for items that belong to groups, such as products in carts.

Pair generation is quadratic in group size, so one huge cart or guest account can make it
prohibitively expensive. Each item's largest groups are therefore deferred: they are skipped during
pair generation and checked only for the few remaining candidates. This is the prefix filter of
set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006); it has no false negatives.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    collect_list,
    collect_set,
    count,
    expr,
    sort_array,
)

from tillhouse.operators.ordered import with_running_totals
from tillhouse.operators.skew import as_lookup, estimate_task_count
from tillhouse.sources.scratch import materialize

# Up to this group size, generating all pairs is cheaper than looking up memberships.
MAX_SMALL_GROUP_SIZE = 512

_NO_CUTOFF = 2**63 - 1


def build_memberships(df: DataFrame, group_col: str, item_col: str) -> DataFrame:
    """Materialize the distinct non-null ``(group_id, item)`` pairs with their ``group_size``.

    Small groups need a single shuffle; large groups stay distributed across tasks. The input is
    scanned several times, so materialize it first if it is expensive to compute.
    """
    group_items = df.filter(
        f"{group_col} IS NOT NULL AND {item_col} IS NOT NULL"
    ).selectExpr(f"{group_col} AS group_id", f"{item_col} AS item")
    large_groups = (
        group_items.groupBy("group_id")
        .count()
        .filter(f"count > {MAX_SMALL_GROUP_SIZE}")
    )
    large_groups = materialize(large_groups.select("group_id"), "crowded")
    small_members = (
        group_items.join(large_groups, "group_id", "anti")
        .repartition(estimate_task_count(group_items), "group_id")
        .groupBy("group_id")
        .agg(collect_set("item").alias("items"))
        .selectExpr("*", "BIGINT(size(items)) AS group_size")
        .selectExpr("group_id", "explode(items) AS item", "group_size")
    )
    large_group_items = group_items.join(large_groups, "group_id", "semi").distinct()
    group_sizes = large_group_items.groupBy("group_id").agg(
        count("*").alias("group_size")
    )
    large_members = large_group_items.join(as_lookup(group_sizes), "group_id")
    return materialize(small_members.unionByName(large_members), "memberships")


def generate_item_pairs(memberships: DataFrame) -> DataFrame:
    """Generate each group's ``item_a`` < ``item_b`` pairs with ``group_size``. Small groups only."""
    return (
        memberships.select("group_id", "item")
        .repartition(estimate_task_count(memberships, "group_size / 2"), "group_id")
        .groupBy("group_id")
        .agg(sort_array(collect_list("item")).alias("items"))
        .selectExpr(
            "*", "size(items) AS group_size", "posexplode(items) AS (before, item_a)"
        )
        .selectExpr(
            "item_a",
            "explode(slice(items, before + 2, group_size)) item_b",
            "group_size",
        )
    )


def find_overlapping_pairs(
    memberships: DataFrame,
    min_shared: int = 1,
    min_jaccard: Fraction = Fraction(0),
    min_groups: int = 1,
    small_group: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Find item pairs with at least ``min_shared`` common groups and ``min_jaccard`` similarity.

    Only items in at least ``min_groups`` groups are considered. Returns ``item_a`` < ``item_b``,
    ``shared``, and each item's group count as ``groups_a`` and ``groups_b``.
    """
    num, denom = min_jaccard.as_integer_ratio()

    def required_overlap_sql(size: str, other_size: str) -> str:
        return f"greatest({min_shared}, ceil({num} * ({size} + {other_size}) / {num + denom}))"

    required_overlap = required_overlap_sql("groups_a", "groups_b")
    min_other_size = f"greatest({min_groups}, ceil({num} * groups / {denom}))"
    min_overlap = required_overlap_sql("groups", min_other_size)
    # A Jaccard threshold prunes most pairs on a partial count, so it pays to defer more groups.
    defer_above = 1 if min_jaccard else small_group
    cutoffs = _compute_cutoffs(memberships, min_overlap, defer_above)
    cutoffs = materialize(
        cutoffs.filter(f"groups >= {max(min_groups, min_shared)}"), "cutoffs"
    )
    with_cutoffs = memberships.filter("group_size > 1").join(cutoffs, "item")

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in cutoffs.columns}
        )

    prefixes = with_cutoffs.filter("group_size < cutoff")
    tasks = estimate_task_count(memberships, f"least(group_size, {small_group}) / 2")
    join_sides = add_suffix(prefixes, "a"), add_suffix(prefixes, "b")
    co_occurrences = _join_in_tiles(*join_sides, "item_b", small_group, tasks)
    min_prefix_overlap = (
        f"{required_overlap} - IF(cutoff_a <= cutoff_b, held_a, held_b) AS to_reach"
    )
    candidates = materialize(
        co_occurrences.filter(
            f"item_a < item_b AND least(groups_a, groups_b) >= {required_overlap}"
        )
        .groupBy("item_a", "item_b", expr(min_prefix_overlap))
        .agg(count("*").alias("met"))
        .filter("met >= to_reach")
        .join(add_suffix(cutoffs, "a"), "item_a")
        .join(add_suffix(cutoffs, "b"), "item_b"),
        "candidates",
    )

    # Any common groups not yet counted were deferred by the item with the lower cutoff.
    deferred = with_cutoffs.filter(
        f"group_size > {defer_above} AND group_size >= cutoff"
    )
    deferred_overlaps = (
        candidates.filter("held_a + held_b > 0")
        .selectExpr(
            "item_a", "item_b", "IF(cutoff_a <= cutoff_b, item_a, item_b) AS item"
        )
        .join(deferred, "item")
        .selectExpr(
            "item_a", "item_b", "group_id", "IF(item = item_a, item_b, item_a) AS item"
        )
        .join(
            memberships.filter(f"group_size > {defer_above}"),
            ["group_id", "item"],
            "left_semi",
        )
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("found"))
    )
    return (
        candidates.join(deferred_overlaps, ["item_a", "item_b"], "left")
        .selectExpr(
            "item_a",
            "item_b",
            "met + ifnull(found, 0) AS shared",
            "groups_a",
            "groups_b",
        )
        .filter(f"shared >= {required_overlap}")
    )


def _compute_cutoffs(
    memberships: DataFrame, min_overlap: str, defer_above: int
) -> DataFrame:
    """Compute each item's group count (``groups``), size ``cutoff`` and deferred count (``held``).

    Groups at or above the cutoff are deferred. An item defers fewer groups than any qualifying
    pair shares, so each such pair is still generated from its smallest common group. The windows
    process one row per distinct group size.
    """
    size_counts = memberships.groupBy(
        "item", expr(f"greatest(group_size, {defer_above}) AS size")
    ).count()
    can_defer = f"size > {defer_above} AND from_size < {min_overlap}"
    return (
        size_counts.selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY item) AS groups",
            "sum(count) OVER (PARTITION BY item ORDER BY size DESC) AS from_size",
        )
        .groupBy("item", "groups")
        .agg(
            expr(f"min(IF({can_defer}, size, {_NO_CUTOFF})) AS cutoff"),
            expr(f"max(IF({can_defer}, from_size, 0)) AS held"),
        )
    )


def count_co_occurring_items(
    memberships: DataFrame, small_group: int = MAX_SMALL_GROUP_SIZE
) -> DataFrame:
    """Return each item's exact count of co-occurring items as ``partners``, omitting zero counts.

    Items in large groups get consecutive indices, and those groups are unioned as bitmaps of
    64 items per word. Items with the same large groups share a 128-bit fingerprint (``kind``)
    and one bitmap. Pairs from small groups are deduplicated and counted for both items unless
    the bitmap already covers them.
    """
    linked = memberships.filter("group_size > 1")
    is_large = f"group_size > {small_group}"
    large_members = linked.filter(is_large).drop("group_size")
    hash_exprs = (f"bit_xor(xxhash64({n}, group_id)) AS half_{n}" for n in (1, 2))
    fingerprints = large_members.groupBy("item").agg(
        expr(f"struct({', '.join(hash_exprs)}) AS kind")
    )
    indexed = with_running_totals(fingerprints, [], ["kind", "item"], place="1")
    items = materialize(
        indexed.selectExpr("item", "kind", "running_place AS place"), "items"
    )
    bit = "shiftleft(1L, INT(place % 64))"

    large_members = large_members.join(items, "item")
    group_fingerprints = large_members.select("group_id", "kind").distinct()
    # Salt each large group by its number of distinct fingerprints, not its number of items.
    sizes = as_lookup(
        group_fingerprints.groupBy("group_id").agg(count("*").alias("group_size"))
    )
    group_bitmaps = (
        large_members.join(sizes, "group_id")
        .groupBy("group_id", "group_size", expr("place DIV 64 AS word"))
        .agg(expr(f"bit_or({bit}) AS bits"))
    )
    joined = _join_in_tiles(
        group_bitmaps, group_fingerprints.join(sizes, "group_id"), "kind", small_group
    )
    masks = materialize(
        joined.groupBy("kind", "word").agg(bit_or("bits").alias("mask")), "masks"
    )
    bitmap_counts = masks.groupBy("kind").agg(
        expr("sum(bit_count(mask)) - 1 AS reached")
    )
    item_bits = items.selectExpr(
        "item AS item_b", "place DIV 64 AS word", f"{bit} AS bit"
    )
    return (
        generate_item_pairs(linked.filter(f"NOT {is_large}"))
        .select("item_a", "item_b")
        .distinct()
        .join(items.selectExpr("item AS item_a", "kind"), "item_a", "left")
        .join(item_bits, "item_b", "left")
        .join(masks, ["kind", "word"], "left")
        .filter("ifnull(mask & bit, 0) = 0")
        .selectExpr("explode(array(item_a, item_b)) AS item", "1L AS reached")
        .unionByName(
            items.join(as_lookup(bitmap_counts), "kind").select("item", "reached")
        )
        .groupBy("item")
        .agg(F.sum("reached").alias("partners"))
    )


def _join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    salt_col: str,
    bucket_size: int,
    tasks: int | None = None,
) -> DataFrame:
    """Run a salted join on ``group_id``, splitting each group into buckets of bounded size.

    ``right`` is bucketed by a hash of ``salt_col`` and ``left`` is replicated to every bucket.
    Set ``tasks`` if the join produces many more rows than it reads.
    """
    num_buckets = f"ceil(group_size / {bucket_size})"
    replicated = left.selectExpr(
        "*", f"explode(sequence(1, {num_buckets})) AS tile"
    ).drop("group_size")
    salted = right.selectExpr(
        "*", f"1 + pmod(xxhash64({salt_col}), {num_buckets}) AS tile"
    )
    join_keys = ["group_id", "tile"]
    if tasks:
        replicated, salted = (
            side.repartition(tasks, *join_keys) for side in (replicated, salted)
        )
    return replicated.join(salted, join_keys)
