"""Cluster near-duplicate documents using LSH banding of DartMinHash signatures.

Two texts share an *edge* if the weighted Jaccard similarity of their word shingles meets the
threshold, with each shingle weighted by its occurrence count. Clusters are the connected
components. Every edge is verified against the actual shingles.

Texts whose signatures match in a band share a bucket. Instead of comparing all pairs in a bucket,
each text is compared only with its *hub*, the most central text in any of its buckets. This
resolves a group of close duplicates with one comparison each. Texts in buckets that still span
multiple clusters then go through an exact prefix filter, so the clusters reflect every edge between
texts that share a bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    to_json,
)

from tillhouse.llm.batches import (
    SubstringHasher,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from tillhouse.llm.corpus import (
    document_key,
    fingerprint,
    temp_column_name,
    sanitize_text,
    expand_struct,
)
from tillhouse.llm.dart_minhash import signature
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import as_lookup
from tillhouse.sources.scratch import materialize

# Relax the threshold in prefilters so that rounding cannot drop pairs exactly at the threshold.
_THRESHOLD_TOLERANCE_FACTOR = 1 - 1e-9
_PARITY_WORDS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters.

    A pair with similarity s shares no bucket with probability (1 - s^band_size)^bands. With the
    defaults, that is 5e-5 at the threshold and 2e-10 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's smallest id) and ``kept`` for each input row.

    Exactly one row per cluster is kept, even with duplicate rows or ids; null ids sort last. Text
    is lowercased and split on whitespace. A text shorter than the shingle size forms one shingle.
    A text with no words clusters only with its exact duplicates. Null text is treated as empty.
    """
    rows, representatives = _assign_clusters(docs, similarity)
    return rows.join(representatives, "fingerprint").select(
        "doc_id",
        col("keeper.doc_id").alias("class_id"),
        (col("row") == col("keeper.node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row that ``cluster_near_duplicates`` keeps for each cluster, with all columns."""
    _, representatives = _assign_clusters(docs, similarity)
    key_col = temp_column_name("doc")
    rank_col = temp_column_name("place")
    kept_keys = representatives.filter("node = keeper.node").select(
        col("keeper.doc").alias(key_col)
    )
    tiebreaker = to_json(struct("*").dropFields("text"))
    return (
        docs.withColumn(key_col, document_key())
        .withColumn(
            rank_col, row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
        )
        .filter(col(rank_col) == 1)
        .join(kept_keys, key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def _assign_clusters(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the input rows with node ids, and each distinct text's representative (``keeper``)."""
    docs = docs.select(
        "doc_id", document_key().alias("doc"), sanitize_text().alias("text")
    )
    shingler = _Shingler(similarity)
    buckets = map_texts(col("text"), shingler.buckets, "buckets ARRAY<BIGINT>")
    rows = expand_struct(
        docs.withColumn("fingerprint", fingerprint(col("text"))), buckets
    )
    rows = rows.drop("text").withColumn("node", monotonically_increasing_id())
    rows = materialize(rows, "rows")

    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "doc", "node")
    texts = rows.groupBy("fingerprint", "buckets").agg(F.min(sort_key).alias("first"))
    texts = materialize(texts.withColumn("node", col("first.node")), "texts")

    members = _get_bucket_members(texts)
    candidates = texts.join(members, "node", "left_semi").select("node", "first.doc")
    schema = "shingles ARRAY<BIGINT>, parities ARRAY<BIGINT>"
    shingles = map_texts(col("text"), shingler.occurrences, schema)
    shingled = docs.join(materialize(candidates, "candidates"), "doc").dropDuplicates(
        ["doc"]
    )
    shingled = expand_struct(shingled, shingles).select("node", "shingles", "parities")
    shingled = materialize(shingled, "shingles")

    clusters = _find_roots(_links(_find_hubs(members), shingled, similarity))
    unresolved = _get_unresolved_texts(members, clusters).join(shingled, "node")
    prefix_index = _build_prefix_index(
        unresolved, similarity.threshold * _THRESHOLD_TOLERANCE_FACTOR
    )
    cross_edges = materialize(
        _find_cross_cluster_edges(prefix_index, shingled, similarity), "links"
    )
    if not cross_edges.isEmpty():
        clusters = connected_components(cross_edges.union(clusters), "one", "other")

    texts = _with_cluster(texts, clusters)
    cluster_mins = texts.groupBy("class").agg(F.min("first").alias("keeper"))
    representatives = texts.join(as_lookup(cluster_mins), "class").select(
        "fingerprint", "node", "keeper"
    )
    return rows.withColumnRenamed("node", "row"), representatives


class _Shingler:
    def __init__(self, similarity: SimilarityConfig):
        self.similarity = similarity
        self._hashes = SubstringHasher()

    def _weighted_sets(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct shingle hashes and their counts."""
        tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
        data, offsets = flatten_bytes(tokens.flatten())
        lengths = np.diff(offsets).astype(np.uint64)
        word_hashes = mix64(
            self._hashes(data, offsets[:-1], offsets[1:]) + (lengths << 32)
        )
        word_hashes = word_hashes[lengths > 0]
        for start, end in pairwise(
            lengths_to_offsets(lengths > 0)[tokens.offsets.to_numpy()].tolist()
        ):
            width = min(self.similarity.shingle_words, max(end - start, 1))
            shifted_hashes = (
                word_hashes[start + k : end - width + k + 1] for k in range(width)
            )
            yield np.unique(_combine_hashes(shifted_hashes), return_counts=True)

    def buckets(self, texts: pa.Array) -> list[list]:
        """Return each text's LSH buckets, one hash per signature band."""
        bands = self.similarity.bands
        band_size = self.similarity.band_size
        buckets = []
        for shingles, counts in self._weighted_sets(texts):
            minhashes = (
                signature(shingles, counts, bands * band_size)
                if len(counts)
                else shingles
            )
            buckets.append(
                _combine_hashes(minhashes.reshape(band_size, -1)).view(np.int64)
            )
        return [buckets]

    def occurrences(self, texts: pa.Array) -> list[list]:
        """Return each text as a set with one element per shingle occurrence, plus a parity bitmap.

        Elements are hashed into bins, and a bin's bit is set if its count is odd. The Hamming
        distance between two bitmaps is a lower bound on the size of the sets' symmetric difference
        (Sandes et al., 2020).
        """
        weighted_sets = self._weighted_sets(texts)
        sets = [
            concat_ranges(shingles.view(np.int64), counts)
            for shingles, counts in weighted_sets
        ]
        num_bins = 64 * _PARITY_WORDS
        bin_counts = (
            np.bincount(elements % num_bins, minlength=num_bins) for elements in sets
        )
        return [sets, [np.packbits(counts & 1).view(np.int64) for counts in bin_counts]]


def _combine_hashes(hashes) -> np.ndarray:
    """Combine equal-length hash arrays element-wise. The result depends on their order."""
    combined = 0
    for hash_array in hashes:
        combined = combined * 0x9E3779B97F4A7C15 + hash_array
    return combined


def _get_bucket_members(texts: DataFrame) -> DataFrame:
    """Return members of non-singleton buckets. ``reach`` is the total size of a text's buckets."""
    members = texts.select("node", explode("buckets").alias("bucket"))
    sizes = as_lookup(members.groupBy("bucket").count().filter("count > 1"))
    reach = F.sum("count").over(Window.partitionBy("node")).alias("reach")
    return materialize(
        members.join(sizes, "bucket").select("bucket", "node", reach), "members"
    )


def _find_hubs(members: DataFrame) -> DataFrame:
    """Pair each text (``one``) with the highest-``reach`` text (``other``) in any of its buckets."""
    pivots = members.groupBy("bucket").agg(
        F.max(struct("reach", "node")).alias("pivot")
    )
    return (
        members.join(as_lookup(pivots), "bucket")
        .groupBy(col("node").alias("one"))
        .agg(F.max("pivot")["node"].alias("other"))
        .filter("one <> other")
    )


def _find_roots(hub_edges: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its root hub (``component``) by pointer jumping.

    Each text has one hub, with a higher ``reach``, so the edges form a forest. Each pass halves
    its depth.
    """
    parents = materialize(hub_edges.toDF("node", "component"), "hubs")
    while True:
        grandparents = parents.toDF("component", "above")
        if parents.join(grandparents, "component", "left_semi").isEmpty():
            return parents
        joined = parents.join(grandparents, "component", "left")
        parents = materialize(
            joined.selectExpr("node", "nvl(above, component) component"), "hubs"
        )


def _links(
    pairs: DataFrame, shingled: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct (``one``, ``other``) pairs that meet the Jaccard similarity threshold."""
    shingled = shingled.select("node", "shingles")
    return (
        pairs.distinct()
        .join(shingled.toDF("one", "these"), "one")
        .join(shingled.toDF("other", "those"), "other")
        .withColumn("common", size(array_intersect("these", "those")))
        .filter(
            expr("common / (size(these) + size(those) - common)")
            >= similarity.threshold
        )
        .select(pairs.columns)
    )


def _with_cluster(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    return nodes.join(clusters, "node", "left").withColumn(
        "class", coalesce("component", "node")
    )


def _get_unresolved_texts(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the texts in buckets that still span multiple clusters."""
    members = _with_cluster(members, clusters)
    bucket_flags = members.groupBy("bucket").agg(
        expr("min(class) < max(class) AS divided")
    )
    unresolved = members.join(
        as_lookup(bucket_flags.filter("divided")), "bucket", "left_semi"
    )
    return materialize(unresolved.select("node", "class").distinct(), "unsettled")


def _build_prefix_index(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Build a prefix-filter index for cross-cluster pairs that may reach ``min_similarity``.

    With shingles ordered from rare to common, the overlap of two texts is bounded by the number of
    shingles either has left at their first shared one (Xiao et al., 2008). This gives an upper
    bound (``room``) on a matching text's weight, so texts are joined on their rarest shingles
    rather than on common boilerplate. An entry is pruned if its bound is below the minimum text
    weight for that shingle.
    """
    shingles = texts.select(
        "node",
        "class",
        size("shingles").alias("weight"),
        explode("shingles").alias("shingle"),
    )
    shared_shingles = as_lookup(shingles.groupBy("shingle").count().filter("count > 1"))
    remaining = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "shingle")
    )
    prefixes = (
        shingles.join(shared_shingles, "shingle")
        .withColumn("room", remaining * (1 + 1 / min_similarity) - col("weight"))
        .filter(col("room") >= min_similarity * col("weight"))
    )
    prefixes = materialize(prefixes.drop("count"), "prefixes")
    cross_cluster_shingles = (
        prefixes.groupBy("shingle", "class")
        .agg(
            count("*").alias("texts"),
            F.min("weight").alias("weight"),
            F.max(struct("room", "node"))["node"].alias("roomiest"),
        )
        .groupBy("shingle")
        .agg(
            count("*").alias("classes"),
            F.min("weight").alias("lightest"),
            F.max(struct("texts", "class", "roomiest")).alias("largest"),
        )
        .filter("classes > 1")
    )
    entries = prefixes.join(as_lookup(cross_cluster_shingles), "shingle").filter(
        "room >= lightest"
    )
    return materialize(entries, "entries")


def _find_cross_cluster_edges(
    entries: DataFrame, shingled: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges to merge all clusters with similar texts that share an indexed shingle.

    One edge to a shingle's largest cluster is enough, so other texts are first compared with its
    most likely match. Only texts that remain outside that cluster are paired with the rest, and
    the cluster is never joined with itself.
    """
    outside_largest = col("class") != col("largest.class")
    probes = entries.filter(outside_largest).selectExpr(
        "node AS one", "largest.roomiest AS other", "class", "largest.class AS joined"
    )
    merges = (
        _links(probes, shingled, similarity)
        .groupBy("class")
        .agg(F.min("joined").alias("to"))
    )
    merges = materialize(merges, "bridges")
    entries = entries.join(merges, "class", "left").withColumn(
        "class", coalesce("to", "class")
    )
    entries = entries.join(shingled.select("node", "parities"), "node")
    word_indices = range(_PARITY_WORDS)
    hamming_sql = " + ".join(
        f"bit_count(a.parities[{i}] ^ b.parities[{i}])" for i in word_indices
    )
    max_similarity = expr(f"2 / (1 + ({hamming_sql}) / (a.weight + b.weight)) - 1")
    pairs = (
        entries.filter(outside_largest)
        .alias("a")
        .join(entries.alias("b"), "shingle")
        .filter("b.class = b.largest.class OR a.class < b.class")
        .filter("a.room >= b.weight AND b.room >= a.weight")
        .filter(max_similarity >= similarity.threshold * _THRESHOLD_TOLERANCE_FACTOR)
        .selectExpr("a.node AS one", "b.node AS other")
    )
    return _links(pairs, shingled, similarity).union(merges)
