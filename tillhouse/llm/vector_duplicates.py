"""Find near-duplicate embeddings: retrieve candidates by binary code, then verify by exact cosine.

Identical vectors are deduplicated first. The ``binary_codes`` hash tables hold only codes, and full
vectors are joined back only for candidates with a nearby code. Pairs are never shuffled: each task
emits a count and one link per vector.

A bucket too large for one task is split into tiles. A *core* is the set of vectors within half the
threshold angle of a centroid. Any two of them are linked, so they need no pairwise comparison.
Centroids are placed in dense regions of the sample, so a large cluster of near duplicates takes
linear work.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
)

from tillhouse.llm.batches import unflatten_bytes, map_rows
from tillhouse.llm.binary_codes import CodeIndex, fit_index
from tillhouse.llm.corpus import broadcast_if_small, fingerprint
from tillhouse.llm.vectors import as_matrix, is_valid_embedding, normalize_rows
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import as_lookup
from tillhouse.sources.scratch import materialize

_NO_CORE = -1
_MIN_CORE_IN_SAMPLE = 8
_MEMBER_SCHEMA = "tile BINARY, table INT, side INT, core INT, code BINARY, node BIGINT"
_LINK_SCHEMA = "node BIGINT, n_links BIGINT, linked_to BIGINT"


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for the vector index.

    Codes are trained on at most ``sample_rows`` distinct vectors, but every vector is indexed. The
    key length targets about ``bucket_rows`` rows per bucket. Hash tables are added until pairs
    exactly at the threshold reach the target ``recall``; more similar pairs have higher recall. A
    task compares two blocks of about ``tile_rows`` codes at a time.
    """

    sample_rows: int = 4096
    recall: float = 0.995
    bucket_rows: int = 128
    tile_rows: int = 512


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) only if their cosine similarity meets the threshold.

    Returns, for each row, ``vec_id``, ``n_links`` (the number of other rows linked to it),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether the two ids
    are equal). Null, zero and non-finite vectors have no links, and vectors of different dimensions
    are never linked. Duplicate rows are linked like any other identical vectors. Null ids are
    allowed and sort last.
    """
    key = when(is_valid_embedding(), fingerprint(col("embedding").cast("string")))
    keyed_df = vectors.select("vec_id", "embedding", key.alias("key"))
    distinct_df = (
        keyed_df.dropna(subset="key")
        .groupBy("key", "embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("least_id"))
        .withColumns(
            {"length": size("embedding"), "node": monotonically_increasing_id()}
        )
    )
    distinct_df = materialize(distinct_df, "vectors")
    links_by_dim = [
        _links(distinct_df.filter(col("length") == dim), n_vectors, threshold, settings)
        for dim, n_vectors in distinct_df.groupBy("length")
        .count()
        .filter("count > 1")
        .collect()
    ]
    empty_links = distinct_df.limit(0).selectExpr(
        "node", "copies AS n_links", "node AS linked_to"
    )
    links = materialize(
        reduce(DataFrame.unionByName, links_by_dim, empty_links), "vector-links"
    )

    nodes = (
        distinct_df.join(
            connected_components(links, "node", "linked_to"), "node", "left"
        )
        .join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .selectExpr(
            "key",
            "least_id",
            "coalesce(component, node) AS component",
            "zeroifnull(n_links) + copies - 1 AS n_links",
        )
    )
    component_ids = nodes.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    return (
        keyed_df.join(nodes.join(as_lookup(component_ids), "component"), "key", "left")
        .withColumn("component_id", coalesce("component_id", "vec_id"))
        .selectExpr(
            "vec_id",
            "zeroifnull(n_links) AS n_links",
            "component_id",
            "vec_id <=> component_id AS kept",
        )
    )


def _links(
    vectors: DataFrame, n_vectors: int, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return partial link counts and spanning edges for distinct vectors of the same dimension."""
    sample = vectors.orderBy("key").limit(settings.sample_rows).toArrow()
    sample = normalize_rows(as_matrix(sample["embedding"]))
    cores = _DenseCores(sample, threshold)
    training_vectors = np.vstack([sample[cores.of(sample) == _NO_CORE], cores.centres])
    key_bits = max(round(math.log2(n_vectors / settings.bucket_rows)), 4)
    index = fit_index(training_vectors, threshold, settings.recall, key_bits)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            unit_vectors = normalize_rows(as_matrix(batch["embedding"]))
            codes = index.codes(unit_vectors)
            code_bytes = unflatten_bytes(
                codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
            )
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "copies": batch["copies"],
                    "core": cores.of(unit_vectors),
                    "code": code_bytes.cast(pa.binary()),
                    "buckets": list(index.buckets(codes)),
                }
            )

    def retrieve(rows: Iterable[tuple]) -> Iterator[tuple]:
        for members, left, right in _iter_candidate_pairs(rows, index):
            yield from (members[idx] for idx in np.union1d(left, right))

    def rerank(rows: Iterable[tuple]) -> Iterator[tuple]:
        for members, left, right in _iter_candidate_pairs(rows, index):
            nodes, copies, embeddings = map(
                np.array, zip(*(member[-3:] for member in members))
            )
            norms = np.linalg.norm(embeddings, axis=1)
            is_match = (embeddings @ embeddings.T)[left, right] / (
                norms[left] * norms[right]
            ) >= threshold
            yield from _summarize_links(nodes, copies, left[is_match], right[is_match])

    schema = "node BIGINT, copies BIGINT, core INT, code BINARY, buckets ARRAY<BIGINT>"
    vectors = vectors.select("node", "copies", "embedding")
    encoded_df = materialize(vectors.mapInArrow(encode, schema), "codes")
    candidates = map_rows(
        _partition_by_tile(_assign_tiles(encoded_df, settings.tile_rows)),
        retrieve,
        _MEMBER_SCHEMA,
    )
    with_vectors = candidates.join(vectors, "node").select(
        *candidates.columns, "copies", "embedding"
    )
    return map_rows(_partition_by_tile(with_vectors), rerank, _LINK_SCHEMA).unionByName(
        _build_core_links(encoded_df)
    )


class _DenseCores:
    """Clusters in a sample's densest regions, each tight enough that all its vectors are linked."""

    def __init__(self, sample: np.ndarray, threshold: float):
        self._least_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
        adjacency = np.array(
            [sample @ vector >= self._least_cosine for vector in sample]
        )
        centres = []
        unassigned = np.ones(len(sample), bool)
        for idx in np.argsort(-adjacency.sum(axis=1), kind="stable"):
            if (
                unassigned[idx]
                and (members := adjacency[idx] & unassigned).sum()
                >= _MIN_CORE_IN_SAMPLE
            ):
                centres.append(normalize_rows(sample[members].mean(axis=0)))
                unassigned &= ~members & (sample @ centres[-1] < self._least_cosine)
        self.centres = np.reshape(centres, (-1, sample.shape[1]))

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the id of the first core that contains each vector, or ``_NO_CORE``."""
        core_ids = np.full(len(unit_vectors), _NO_CORE, np.int32)
        for core_id, centre in reversed(list(enumerate(self.centres))):
            core_ids[unit_vectors @ centre >= self._least_cosine] = core_id
        return core_ids


def _build_core_links(encoded_df: DataFrame) -> DataFrame:
    """Build the links within cores. The sample size bounds the core count, so broadcast is safe."""
    members = encoded_df.filter(col("core") != _NO_CORE)
    core_stats = members.groupBy("core").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("first")
    )
    return members.join(broadcast(core_stats), "core").selectExpr(
        "node", "rows - copies AS n_links", "first AS linked_to"
    )


def _assign_tiles(encoded_df: DataFrame, tile_rows: int) -> DataFrame:
    """Return one row per code and tile, with ``side`` -1 or 1, or 0 for a single-block tile.

    An oversized bucket is hash-partitioned into blocks, with its largest core's blocks numbered
    last. A tile is a pair of blocks that do not both belong to that core.
    """
    entries = encoded_df.select(
        "core", "code", "node", posexplode("buckets").alias("table", "bucket")
    )
    largest_core = expr(f"max(IF(core = {_NO_CORE}, NULL, struct(count, core)))")
    oversized_buckets = (
        entries.groupBy("table", "bucket", "core")
        .count()
        .groupBy("table", "bucket")
        .agg(F.sum("count").alias("rows"), largest_core.alias("largest"))
        .filter(col("rows") > tile_rows)
        .selectExpr(
            "table",
            "bucket",
            "largest.core AS largest",
            f"ceil((rows - zeroifnull(largest.count)) / {tile_rows}) AS open",
            f"ceil(zeroifnull(largest.count) / {tile_rows}) AS closed",
        )
    )
    oversized_buckets = broadcast_if_small(materialize(oversized_buckets, "crowded"))
    salt = "xxhash64(node)"
    block_pair = "least(own, other), greatest(own, other)"
    return (
        entries.join(oversized_buckets, ["table", "bucket"], "left")
        .fillna({"open": 1, "closed": 0})
        .selectExpr(
            "*",
            f"IF(core = largest, open + pmod({salt}, closed), pmod({salt}, open)) own",
        )
        .filter("open > 0")
        .selectExpr(
            "*",
            "explode(sequence(0, IF(own < open, open + closed, open) - 1)) AS other",
        )
        .selectExpr(
            f"binary(concat_ws(' ', table, hex(bucket), {block_pair})) AS tile",
            "table",
            "int(sign(own - other)) AS side",
            "core",
            "code",
            "node",
        )
    )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition("tile").sortWithinPartitions("tile", "side")


def _iter_candidate_pairs(rows: Iterable[tuple], index: CodeIndex) -> Iterator[tuple]:
    """Yield each tile's members and the candidate pairs assigned exclusively to that tile."""
    for (_, table), members in groupby(rows, itemgetter(0, 1)):
        members = list(members)
        sides, core_ids, codes = zip(*(member[2:5] for member in members))
        sides = np.array(sides)
        core_ids = np.array(core_ids)
        codes = np.frombuffer(b"".join(codes), np.uint64).reshape(len(members), -1)
        left = np.flatnonzero(sides <= 0)
        right = np.flatnonzero(sides >= 0)
        same_core = (core_ids[left, None] == core_ids[right]) & (
            core_ids[right] != _NO_CORE
        )
        pair_mask = (left[:, None] < right) & ~same_core
        left_hits, right_hits = index.retrieved(
            table, codes[left], codes[right], pair_mask
        )
        yield members, left[left_hits], right[right_hits]


def _summarize_links(
    nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterable:
    """Return (node, linked row count, local component root) for each node that has links."""
    src = np.append(left, right)
    dst = np.append(right, left)
    counts = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    has_links = counts > 0
    return zip(
        nodes[has_links].tolist(),
        counts[has_links].tolist(),
        nodes[roots][has_links].tolist(),
    )
