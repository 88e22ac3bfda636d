"""Weighted PageRank over items, where an edge's weight is the number of groups two items share.

Edges are never materialized. Values are summed per group and each member reads the group total,
so propagating along all edges takes one pass over the memberships, regardless of group size.
Small groups are hash-partitioned once into persisted shards of bounded size: each iteration sends
a shard one value per item it contains and gets one back.

The graph is undirected. In terms of ``share``, an item's score per unit of edge weight, PageRank is
therefore a symmetric linear system, which the conjugate gradient method solves in about half the
passes of power iteration. This is the variant by Chronopoulos and Gear (1989).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, sort_array

from tillhouse.operators.overlap import MAX_SMALL_GROUP_SIZE
from tillhouse.operators.skew import as_lookup, estimate_task_count
from tillhouse.sources.scratch import materialize


def group_pagerank(
    memberships: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    small_group: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Compute each linked ``item``'s ``score``, with relative error bounded by ``tolerance``."""
    linked = memberships.filter("group_size > 1")
    items = linked.groupBy("item").agg(expr("sum(group_size - 1) AS weight"))
    items = materialize(items, "items")
    item_count, total_weight = items.agg(count("*"), F.sum("weight")).first()
    if not item_count:
        return items.selectExpr("item", "0D AS score")

    state = items.selectExpr(
        "*",
        f"{1 / total_weight}D AS share",
        f"{1 - damping}D * ({1 / item_count}D - weight / {total_weight}) AS residual",
        "0D AS direction",
        "0D AS direction_effect",
    )
    large_members = linked.filter(f"group_size > {small_group}")
    small_members = linked.filter(f"group_size <= {small_group}").select(
        "group_id", "item"
    )
    # A membership stored in arrays needs less than half the memory of a hash table row.
    num_shards = estimate_task_count(small_members, "0.5")
    small_members = small_members.withColumn(
        "shard", expr(f"INT(pmod(xxhash64(group_id), {num_shards}))")
    )
    # Use more partitions than shards so that few shards hash to the same partition.
    small_members = (
        small_members.repartition(4 * num_shards, "shard")
        .sortWithinPartitions("shard")
        .persist()
    )
    try:
        shards_by_item = (
            small_members.select("item", "shard").distinct().groupBy("item")
        )
        routes = materialize(
            shards_by_item.agg(sort_array(collect_list("shard")).alias("to")), "routes"
        )
        prev_norm, alpha = float("inf"), 1.0
        while not _has_converged(state, damping, tolerance):
            state = materialize(
                _with_effect(state, small_members, routes, large_members, damping),
                "scores",
            )
            norm, curvature = state.selectExpr(
                "sum(residual * push)", "sum(effect * push)"
            ).first()
            beta = norm / prev_norm
            prev_norm, alpha = norm, norm / (curvature - beta * norm / alpha)
            state = _advance(state, beta, alpha)
    finally:
        small_members.unpersist()
    return state.selectExpr("item", "share * weight + residual AS score")


def _has_converged(state: DataFrame, damping: float, tolerance: float) -> bool:
    """Check convergence, bounding each share's error by max(|residual / weight|) / (1 - damping)."""
    error_bound = f"max(abs(residual / weight)) / {1 - damping}D"
    return state.selectExpr(
        f"{error_bound} <= {tolerance}D * (min(share) - {error_bound})"
    ).first()[0]


def _with_effect(
    state: DataFrame,
    small_members: DataFrame,
    routes: DataFrame,
    large_members: DataFrame,
    damping: float,
) -> DataFrame:
    """Add the preconditioned residual ``push`` and its product with the system matrix, ``effect``."""
    state = state.selectExpr("*", "residual / weight AS push")
    pushes = state.select("item", "push")
    messages = routes.join(pushes, "item").selectExpr(
        "explode(to) AS shard", "item", "push"
    )
    small_sums = _sum_pushes_by_shard(small_members, messages)
    contributions = large_members.join(pushes, "item")
    group_totals = as_lookup(
        contributions.groupBy("group_id").agg(F.sum("push").alias("pool"))
    )
    large_sums = contributions.join(group_totals, "group_id").selectExpr(
        "item", "pool - push AS drawn"
    )
    neighbor_sums = (
        small_sums.unionByName(large_sums)
        .groupBy("item")
        .agg(F.sum("drawn").alias("drawn"))
    )
    return state.join(neighbor_sums, "item").selectExpr(
        "*", f"residual - {damping}D * drawn AS effect"
    )


def _sum_pushes_by_shard(memberships: DataFrame, pushes: DataFrame) -> DataFrame:
    """For each shard and item, sum ``push`` over the other members of the item's groups."""

    def sum_neighbors(members: pa.Table, messages: pa.Table) -> pa.Table:
        item_idx = pc.index_in(
            members["item"], messages["item"].combine_chunks()
        ).to_numpy()
        group_idx = (
            members["group_id"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        contributions = messages["push"].to_numpy()[item_idx]
        sums = np.bincount(
            item_idx,
            np.bincount(group_idx, contributions)[group_idx] - contributions,
            len(messages),
        )
        return pa.table({"item": messages["item"], "drawn": sums})

    schema = pushes.selectExpr("item", "push AS drawn").schema.toNullable()
    return (
        memberships.groupBy("shard")
        .cogroup(pushes.groupBy("shard"))
        .applyInArrow(sum_neighbors, schema)
    )


def _advance(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    direction = f"(push + {beta}D * direction)"
    direction_effect = f"(effect + {beta}D * direction_effect)"
    return state.selectExpr(
        "item",
        "weight",
        f"share + {alpha}D * {direction} AS share",
        f"residual - {alpha}D * {direction_effect} AS residual",
        f"{direction} AS direction",
        f"{direction_effect} AS direction_effect",
    )
