"""Approximate nearest neighbour search with an LSH Forest (Bawa et al., 2005).

Each tree hashes every vector to a bit signature, one bit per random hyperplane, and stores the
signatures in a sorted array, so a prefix maps to a contiguous range. A query starts at its longest
matching prefix in each tree. The prefixes are then shortened in lockstep, one bit at a time, until
they match enough candidates, which are ranked by exact distance.

All trees share a short hash prefix (``hash_cells``) that partitions the index into cells across the
cluster. A query searches its home cell first. Those results give an upper bound on the neighbour
distance, which determines the other cells to search. Large cells are sharded by id and searched in
query blocks, so near duplicates do not cause task skew. For exact duplicates, only the smallest ids
are indexed, since ties are broken by id.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.batches import map_rows, concat_ranges
from tillhouse.llm.corpus import broadcast_if_small, fingerprint
from tillhouse.llm.hash_cells import CellPartitioner
from tillhouse.llm.vectors import as_matrix, is_valid_embedding
from tillhouse.operators.ordered import top_n_per_group
from tillhouse.sources.scratch import materialize

_BITS = 32
_CELL_KEYS = ["length", "cell"]
_MIN_SHARDS = 8
_QUERY_BATCH_SIZE = 256
_ROWS_PER_PLANE = 16

CandidateFinder = Callable[[np.ndarray, np.ndarray], Iterator[np.ndarray]]


@dataclass(frozen=True)
class ForestSettings:
    """Configuration for building and searching an LSH Forest.

    Each forest uses ``probes`` of its own vectors as test queries to calibrate the number of
    candidates needed to reach the target ``recall``. ``numbers_per_shard`` is the size of a shard
    and of a query block, in vector components. Cells are centred on a sample of at most
    ``sample_rows`` vectors, and a query searches enough cells to cover a neighbour with
    probability ``coverage``. Every distinct vector is indexed.
    """

    trees: int = 64
    recall: float = 0.95
    probes: int = 48
    numbers_per_shard: int = 1 << 22
    sample_rows: int = 1024
    coverage: float = 0.99
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs have the columns ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``score`` (double-precision Euclidean distance). Ties are broken by the
    smaller id, and a query never matches its own id. Rows with a null id, or with a null, zero or
    non-finite vector, are ignored. Only vectors of the same dimension are compared. An id with
    multiple rows is scored by its minimum distance.
    """

    def find_candidates(
        points: np.ndarray, query_points: np.ndarray
    ) -> Iterator[np.ndarray]:
        forest = HashForest(points, settings)
        return forest.candidates(query_points, forest.candidates_needed(k))

    vectors, queries = _limit_duplicate_vectors(
        _filter_valid_vectors(vectors), k
    ), _filter_valid_vectors(queries)
    num_shards, shard_size = _estimate_shards(vectors, settings.numbers_per_shard)
    sample = vectors.orderBy(xxhash64("vec_id", "embedding")).limit(
        settings.sample_rows
    )
    partitioner = CellPartitioner(
        sample.toArrow()["embedding"], num_shards, settings.seed
    )

    @arrow_udf("long")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(partitioner.of(embeddings))

    def search(query_df: DataFrame) -> DataFrame:
        return _search(
            vectors,
            query_df,
            k,
            find_candidates,
            shard_size,
            settings.numbers_per_shard,
        )

    vectors = materialize(
        vectors.withColumn("cell", assign_cell("embedding")), "vectors"
    )
    queries = materialize(
        queries.withColumn("cell", assign_cell("embedding")), "queries"
    )
    home_results = materialize(
        _rank_top_k(search(queries.withColumn("radius", lit(math.inf))), k), "home"
    )
    extra_results = search(
        _route_to_extra_cells(queries, home_results, k, partitioner, settings.coverage)
    )
    return _rank_top_k(extra_results.unionByName(home_results.drop("rank")), k)


def measure_recall(
    vectors: DataFrame, queries: DataFrame, results: DataFrame, k: int = 10
) -> float:
    """Compute recall@k of ``results`` against a brute-force search for the given queries."""

    def select_all_rows(
        points: np.ndarray, query_points: np.ndarray
    ) -> Iterator[np.ndarray]:
        return repeat(np.arange(len(points)), len(query_points))

    vectors = _filter_valid_vectors(vectors).withColumn("cell", lit(0))
    queries = _filter_valid_vectors(queries).withColumns(
        {"cell": lit(0), "radius": lit(math.inf)}
    )
    size = ForestSettings.numbers_per_shard
    ground_truth = _rank_top_k(
        _search(
            vectors,
            queries,
            k,
            select_all_rows,
            _estimate_shards(vectors, size)[1],
            size,
        ),
        k,
    )
    hits = results.select("query_id", "vec_id", lit(1.0).alias("hit"))
    recall = coalesce(avg(zeroifnull("hit")), lit(1.0))
    return (
        ground_truth.join(hits, ["query_id", "vec_id"], "left").agg(recall).first()[0]
    )


class HashForest:
    """In-memory LSH Forest index for a single shard."""

    def __init__(self, points: np.ndarray, settings: ForestSettings):
        self._points, self._settings = points, settings
        rng = np.random.default_rng(settings.seed)
        self._normals = rng.standard_normal((settings.trees, _BITS, points.shape[1]))
        # Anchor each hyperplane at the mean of a small sample, so it also splits uncentred data.
        anchor_rows = rng.integers(
            len(points), size=(_ROWS_PER_PLANE, settings.trees, _BITS)
        )
        self._offsets = np.mean(
            [(points[rows] * self._normals).sum(-1) for rows in anchor_rows], 0
        )
        signatures = self._strings_of(points)
        self._rows = np.argsort(signatures, kind="stable")
        self._strings = np.take_along_axis(signatures, self._rows, axis=1)

    def _strings_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bit signature packed into an integer, with one row per tree."""
        tree_bits = (
            points @ n.T > offsets for n, offsets in zip(self._normals, self._offsets)
        )
        return np.array(
            [np.packbits(bits, axis=1).view(">u4")[:, 0] for bits in tree_bits],
            np.int64,
        )

    def candidates(
        self, queries: np.ndarray, min_candidates: int
    ) -> Iterator[np.ndarray]:
        """Yield at least ``min_candidates`` row indices per query, or all if there are fewer."""
        min_candidates = min(min_candidates, len(self._points))
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
            for starts, sizes in zip(
                *self._descend(queries[offset : offset + _QUERY_BATCH_SIZE])
            ):
                is_candidate = np.zeros(len(self._points), bool)
                for level in np.flatnonzero(sizes.sum(axis=1) >= min_candidates):
                    is_candidate[
                        self._rows.take(concat_ranges(starts[level], sizes[level]))
                    ] = True
                    if np.count_nonzero(is_candidate) >= min_candidates:
                        break
                yield np.flatnonzero(is_candidate)

    def _descend(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each prefix range, indexed by query, level and tree.

        Level 0 is the full signature. Prefixes longer than a tree's longest match have empty ranges.
        """
        spans = 1 << np.arange(_BITS + 1)
        starts, ends = np.empty(
            (2, len(queries), _BITS + 1, len(self._strings)), np.int64
        )
        for tree, (index, signatures) in enumerate(
            zip(self._strings, self._strings_of(queries))
        ):
            lower_bounds = signatures[:, None] // spans * spans
            starts[..., tree] = tree * len(index) + np.searchsorted(index, lower_bounds)
            ends[..., tree] = tree * len(index) + np.searchsorted(
                index, lower_bounds + spans
            )
        return starts, ends - starts

    def candidates_needed(self, k: int) -> int:
        """Return a candidate count at which the probe queries reach the configured recall."""
        probes = self._points[:: math.ceil(len(self._points) / self._settings.probes)]
        k = min(k, len(self._points) - 1)
        distances = (_distances(self._points, probe) for probe in probes)
        neighbour_masks = [dists <= np.partition(dists, k)[k] for dists in distances]
        num_candidates = 4 * (k + 1)
        while True:
            probe_results = zip(
                neighbour_masks, self.candidates(probes, num_candidates)
            )
            hits = [
                min(np.count_nonzero(mask[rows]) - 1, k) for mask, rows in probe_results
            ]
            if np.mean(hits) >= min(self._settings.recall, 1) * k:
                return num_candidates
            num_candidates += num_candidates // 2


def _distances(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - query).sum(axis=1))


def _route_to_extra_cells(
    queries: DataFrame,
    home_results: DataFrame,
    k: int,
    partitioner: CellPartitioner,
    coverage: float,
) -> DataFrame:
    """Return one row per query and additional ``cell`` to search, with its search ``radius``."""

    def route_queries(rows: Iterable[tuple]) -> Iterator[tuple]:
        for vec_id, embedding, length, home_cell, radius in rows:
            for cell in partitioner.around(embedding, home_cell, radius, coverage):
                yield vec_id, embedding, length, cell, radius

    radii = home_results.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score"
    )
    with_radius = queries.join(radii, "vec_id", "left").select(
        "vec_id",
        "embedding",
        *_CELL_KEYS,
        coalesce("score", lit(math.inf)).alias("radius")
    )
    return map_rows(
        with_radius, route_queries, ", ".join(map(" ".join, with_radius.dtypes))
    )


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    finder: CandidateFinder,
    shard_size: int,
    block_size: int,
) -> DataFrame:
    """Return each query's top ``k`` candidates within ``radius`` from each shard of its ``cell``."""
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(shard) or not len(query_block):
            return schema.empty_table()
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        points = as_matrix(shard["embedding"])
        query_ids = query_block["vec_id"].to_numpy()
        query_points = as_matrix(query_block["embedding"])
        results = []
        query_rows = zip(query_ids, query_points, query_block["radius"].to_numpy())
        for (query_id, query_point, radius), rows in zip(
            query_rows, finder(points, query_points)
        ):
            rows = rows[ids[rows] != query_id]
            scores = _distances(points[rows], query_point)
            group_starts = np.flatnonzero(np.diff(ids[rows], prepend=ids[rows[:1]] - 1))
            candidate_ids = ids[rows[group_starts]]
            scores = np.minimum.reduceat(scores, group_starts)
            top_k = _smallest_k_indices(scores, k)
            top_k = top_k[scores[top_k] <= radius]
            results.append(
                (np.full(len(top_k), query_id), candidate_ids[top_k], scores[top_k])
            )
        return pa.table([np.concatenate(column) for column in zip(*results)], schema)

    shard_counts = _count_parts_per_cell(vectors, shard_size, "shards")
    block_counts = _count_parts_per_cell(queries, block_size, "blocks")
    layout = broadcast_if_small(
        materialize(shard_counts.join(block_counts, _CELL_KEYS), "cells")
    )
    vector_shards = vectors.join(layout, _CELL_KEYS).select(
        *vectors.columns,
        _hash_bucket("shards").alias("shard"),
        _explode_buckets("blocks").alias("block")
    )
    query_blocks = queries.join(layout, _CELL_KEYS).select(
        *queries.columns,
        _explode_buckets("shards").alias("shard"),
        _hash_bucket("blocks").alias("block")
    )
    keys = (*_CELL_KEYS, "shard", "block")
    return (
        vector_shards.groupBy(*keys)
        .cogroup(query_blocks.groupBy(*keys))
        .applyInArrow(search_shard, "query_id BIGINT, vec_id BIGINT, score DOUBLE")
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    min_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked = top_n_per_group(min_scores, ["query_id"], ["score", "vec_id"], k)
    return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _smallest_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest scores, breaking ties by the lower index."""
    indices = np.flatnonzero(
        scores <= (np.partition(scores, k)[k] if len(scores) > k else np.inf)
    )
    return indices[np.argsort(scores[indices], kind="stable")[:k]]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return df.filter(is_valid_embedding() & isnotnull("vec_id")).selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id",
        "embedding AS embedding",
        "size(embedding) AS length",
    )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep only the ``k`` + 1 smallest ids in each group of identical vectors.

    Identical vectors tie for every query, and a query excludes only its own id, so the results are
    unchanged. This bounds the per-query cost of a duplicate group regardless of its size.
    """
    keyed = vectors.withColumn("key", fingerprint(col("embedding").cast("string")))
    ranked = top_n_per_group(
        keyed.select("key", "vec_id").distinct(), ["key"], ["vec_id"], k + 2
    )
    cutoffs = ranked.filter(col("place") == k + 2).selectExpr(
        "key", "vec_id AS first_beaten"
    )
    return (
        keyed.join(broadcast_if_small(materialize(cutoffs, "copies")), "key", "left")
        .filter("first_beaten IS NULL OR vec_id < first_beaten")
        .select(vectors.columns)
    )


def _estimate_shards(vectors: DataFrame, max_shard_size: int) -> tuple[int, int]:
    """Return the shard count and shard size in vector components, assuming an even distribution."""
    total_components = vectors.agg(F.sum("length")).first()[0] or 1
    num_shards = max(math.ceil(total_components / max_shard_size), _MIN_SHARDS)
    return num_shards, math.ceil(total_components / num_shards)


def _count_parts_per_cell(
    df: DataFrame, components_per_part: int, output_col: str
) -> DataFrame:
    num_parts = ceil(F.sum("length") / components_per_part).cast("int")
    return df.groupBy(*_CELL_KEYS).agg(num_parts.alias(output_col))


def _hash_bucket(num_buckets_col: str) -> Column:
    return pmod(xxhash64("vec_id"), num_buckets_col).cast("int")


def _explode_buckets(num_buckets_col: str) -> Column:
    return explode(sequence(lit(0), col(num_buckets_col) - 1))
