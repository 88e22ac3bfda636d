"""Extend repeats that are maximal within segments to repeats that are maximal in the full texts.

Occurrences are never compared pairwise or collected per group. The context they all share on one
side is the common prefix of the lexicographic minimum and maximum of their contexts, and both are
partially aggregated before the shuffle.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    struct,
    xxhash64,
)

from tillhouse.llm.batches import map_rows
from tillhouse.llm.suffix_array import common_prefix_length
from tillhouse.operators.skew import as_lookup
from tillhouse.sources.scratch import materialize

# Bytes of context read on each side in the first pass, and the growth factor for each later pass.
_EXTENSION_BYTES = 32


def extend_repeats(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Extend each repeat as far as all its occurrences match, and deduplicate the results.

    ``occurrences`` has ``group_id``, ``length``, ``doc`` and ``start``, and ``texts`` has ``doc``
    and ``bytes``. The result has the columns of ``occurrences`` plus ``n_occurrences``.
    """
    pending = materialize(_merge_overlapping_repeats(occurrences), "occurrences")
    texts = texts.join(pending.select("doc").distinct(), "doc").dropDuplicates(["doc"])
    maximal_dfs, context_bytes = [], _EXTENSION_BYTES
    while not pending.isEmpty():
        extended = pending.join(
            _compute_common_extension(pending, texts, context_bytes), "group_id"
        ).selectExpr(
            "group_id",
            "before + length + after AS length",
            "doc",
            "start - before AS start",
            f"greatest(before, after) < {context_bytes} AS is_maximal",
        )
        extended = materialize(extended, "occurrences")
        maximal_dfs.append(extended.filter("is_maximal").drop("is_maximal"))
        pending = extended.filter("NOT is_maximal")
        context_bytes = context_bytes * _EXTENSION_BYTES
    return (
        _merge_overlapping_repeats(reduce(DataFrame.union, maximal_dfs))
        if maximal_dfs
        else pending
    )


def _compute_common_extension(
    occurrences: DataFrame, texts: DataFrame, context_bytes: int
) -> DataFrame:
    """Count each group's shared context ``before`` and ``after``, capped at ``context_bytes``."""

    def extract_contexts(rows: Iterable[tuple]) -> Iterator[tuple]:
        for text, *span_fields in rows:
            for group_id, start, end in zip(*span_fields):
                yield group_id, text[max(start - context_bytes, 0) : start][::-1], text[
                    end : end + context_bytes
                ]

    def compute_prefix_lengths(rows: Iterable[tuple]) -> Iterator[tuple]:
        for group_id, before, after in rows:
            yield group_id, common_prefix_length(*before), common_prefix_length(*after)

    spans = expr("collect_set(struct(group_id, start, start + length AS end)) AS own")
    spans_by_doc = occurrences.groupBy("doc").agg(spans).join(texts, "doc")
    contexts = map_rows(
        spans_by_doc.select("bytes", "own.group_id", "own.start", "own.end"),
        extract_contexts,
        "group_id STRING, before BINARY, after BINARY",
    )
    min_max_exprs = (
        array(F.min(side), F.max(side)).alias(side) for side in ("before", "after")
    )
    group_bounds = contexts.groupBy("group_id").agg(*min_max_exprs)
    extensions = map_rows(
        group_bounds, compute_prefix_lengths, "group_id STRING, before INT, after INT"
    )
    return materialize(extensions, "agreement")


def _merge_overlapping_repeats(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping, adjacent or identical repeats, keeping the first one's id.

    Repeats are merged only if they occur in the same documents at the same relative offsets.
    """
    origins = occurrences.groupBy("group_id").agg(F.min("start").alias("origin"))
    position_hash = xxhash64("doc", col("start") - col("origin")).cast("decimal(20)")
    signatures = (
        occurrences.join(as_lookup(origins), "group_id")
        .groupBy("group_id", "origin", (col("origin") + col("length")).alias("end"))
        .agg(F.sum(position_hash).alias("pattern"), count("*").alias("n_occurrences"))
    )
    window = Window.partitionBy("pattern", "n_occurrences").orderBy("origin")
    starts_chain = coalesce(lag("end").over(window) < col("origin"), lit(True))
    merged_repeats = (
        signatures.withColumn("chain", count_if(starts_chain).over(window))
        .groupBy("pattern", "n_occurrences", "chain")
        .agg(
            F.min(struct("origin", "group_id"))["group_id"].alias("group_id"),
            (F.max("end") - F.min("origin")).alias("length"),
        )
    )
    merged_occurrences = occurrences.drop("length").join(merged_repeats, "group_id")
    return merged_occurrences.select(*occurrences.columns, "n_occurrences")
