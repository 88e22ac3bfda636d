"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations grows logarithmically with path length. Each task also contracts the
edges in its own partition, which resolves small components without further iterations.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.operators.skew import as_lookup
from tillhouse.sources.scratch import materialize

# Bounds a task's memory: two million edges at Spark's default Arrow batch size.
_MAX_BUFFERED_BATCHES = 200


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected ``node`` to the smallest node in its ``component``, omitting that root."""
    parent_edges = edges.filter(f"{src_col} <> {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS parent",
    )
    parent_edges = materialize(_contract_within_partitions(parent_edges), "links")
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(
            _contract_within_partitions(_small_star(_large_star(parent_edges))), "links"
        )
    return parent_edges.withColumnRenamed("parent", "component")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return as_lookup(edges.groupBy("node").agg(F.min("parent").alias("smallest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = edges.join(grandparents, "parent", "left")
    return joined.selectExpr("node", "coalesce(smallest, parent) AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its other parents, to its smallest parent."""
    return edges.join(_get_min_parents(edges), "node").selectExpr(
        "IF(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, parents, has_child)"
    )
    node_stats = endpoints.groupBy("node").agg(
        expr("sum(parents) + max(has_child) AS ties")
    )
    return node_stats.filter("ties > 1").isEmpty()


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars. Rebalancing splits skewed parent keys."""

    def contract_to_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _MAX_BUFFERED_BATCHES):
            endpoints = np.concatenate(
                [batch[col_idx].to_numpy() for col_idx in (0, 1) for batch in chunk]
            )
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            src_idx, dst_idx = np.split(node_indices, 2)
            root = np.arange(len(nodes))
            while (root[src_idx] != root[dst_idx]).any():
                edge_roots = np.sort([root[src_idx], root[dst_idx]], axis=0)
                np.minimum.at(root, edge_roots[1], edge_roots[0])
                while (root != root[root]).any():
                    root = root[root]
            is_child = nodes != nodes[root]
            yield pa.record_batch(
                {"node": nodes[is_child], "parent": nodes[root][is_child]}
            )

    return edges.hint("rebalance", "parent").mapInArrow(
        contract_to_stars, "node BIGINT, parent BIGINT"
    )
