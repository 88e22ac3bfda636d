"""Find and remove duplicate substrings using suffix arrays.

No global suffix array is built. Each window of ``min_length`` bytes has an *anchor*, its substring
with the smallest hash (a minimizer), so identical windows have identical anchors. Consecutive
windows with the same anchor form a *chunk* (also called a piece), and all chunks with that anchor
form a *shard*. All occurrences of a window land in one shard, so each shard gets its own small
suffix array. Hashes are used only to partition the chunks; repeats are found by comparing bytes.

Only chunks whose anchor occurs more than once are extracted, and identical chunks are scanned once.
A shard with too many distinct chunks is rechunked with longer anchors, down to single windows if
necessary.

Word-level repeats are found the same way, after encoding the texts with ``word_codes``.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    expr,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    substring,
    transform,
    when,
    zip_with,
)

from tillhouse.llm import word_codes
from tillhouse.llm.batches import map_rows, map_texts
from tillhouse.llm.corpus import document_key, temp_column_name
from tillhouse.llm.piece_cutter import Chunk, PieceCutter
from tillhouse.llm.suffix_array import LcpInterval, find_maximal_repeats
from tillhouse.llm.whole_repeats import extend_repeats
from tillhouse.operators.skew import as_lookup
from tillhouse.sources.scratch import materialize

MIN_LENGTH = 400
MIN_WORDS = 50
CHUNKS_PER_SHARD = 512

_CHUNK_SCHEMA = (
    "doc BINARY, shard BIGINT, piece BINARY, bytes BINARY, anchor INT, "
    "starts ARRAY<INT>, step INT, times INT"
)
_CHUNK_COLUMNS = [column.split()[0] for column in _CHUNK_SCHEMA.split(", ")]
_SPANS_TYPE = "ARRAY<STRUCT<start INT, end INT>>"

TextEncoder = Callable[[bytes], bytes]


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    pieces_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Remove all repeated substrings of at least ``min_length`` bytes from ``text``.

    Every occurrence is removed, including overlapping ones and those within a single document.
    Adds three columns to each row, overwriting any with the same name:

    - ``removed``: the maximal spans of removed UTF-8 bytes, as sorted (start, end) pairs;
    - ``kept_bytes``: the remaining bytes, concatenated;
    - ``kept_text``: the remaining text, without partial characters at span boundaries.

    Null text is treated as empty. Ids may be null or duplicated, and a duplicate row counts as a
    repeat of its text. ``pieces_per_shard`` bounds task memory and does not affect the result.
    """
    repeated_spans = _find_repeated_spans(
        _filter_by_min_bytes(docs, min_length), min_length, pieces_per_shard
    )
    return _remove_spans(docs, repeated_spans, lambda text, spans: spans)


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    pieces_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Remove all repeated sequences of at least ``min_words`` words from ``text``.

    Words are split on ASCII whitespace, so matching is independent of word length and line
    wrapping. Whitespace around a removed span is preserved. See ``remove_repeats`` for the added
    columns and the handling of nulls and duplicate rows.
    """

    @arrow_udf(_SPANS_TYPE)
    def byte_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        ranges = [
            (
                word_codes.to_text_ranges(
                    text, map(itemgetter("start", "end"), doc_spans)
                )
                if doc_spans
                else []
            )
            for text, doc_spans in zip(texts.to_pylist(), spans.to_pylist())
        ]
        return pa.array(ranges, spans.type)

    def to_byte_spans(text: Column, spans: Column) -> Column:
        return byte_spans_udf.asNondeterministic()(when(size(spans) > 0, text), spans)

    min_length = min_words * word_codes.CODE_WIDTH
    encoder = word_codes.WordEncoder()
    candidates = _filter_by_min_bytes(docs, 2 * min_words - 1)
    return _remove_spans(
        docs,
        _find_repeated_spans(candidates, min_length, pieces_per_shard, encoder),
        to_byte_spans,
    )


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    pieces_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Find maximal repeats and return one row per occurrence.

    Returns ``group_id``, ``length``, ``n_occurrences``, ``doc_id`` and ``start``, with lengths and
    offsets in UTF-8 bytes. A repeat extends in both directions as far as all its occurrences match.
    Every repeat containing ``min_length`` consecutive bytes that occur nowhere else is reported.
    Other repeats are fully contained in reported ones and may be omitted, since a run of a single
    character has as many repeats as bytes. Nulls and duplicate rows are handled as in
    ``remove_repeats``.
    """
    pieces = _build_candidate_chunks(
        _filter_by_min_bytes(docs, min_length), min_length, pieces_per_shard
    )
    matches = _scan(
        pieces, _iter_occurrences, "offset INT, length INT, number INT", min_length
    )
    occurrences = _resolve_doc_positions(matches, pieces).select(
        concat_ws("-", F.hex("shard"), "number").alias("group_id"),
        "length",
        "doc",
        explode(sequence("start", "last_start", "step")).alias("start"),
    )
    doc_ids = docs.select(document_key().alias("doc"), "doc_id").distinct()
    return (
        extend_repeats(
            materialize(occurrences, "occurrences"), _select_keyed_texts(docs)
        )
        .join(doc_ids, "doc")
        .select("group_id", "length", "n_occurrences", "doc_id", "start")
    )


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key().alias("doc"), _text_bytes().alias("bytes"))


def _filter_by_min_bytes(docs: DataFrame, min_bytes: int) -> DataFrame:
    return docs.filter(octet_length("text") >= min_bytes)


def _find_repeated_spans(
    docs: DataFrame,
    min_length: int,
    pieces_per_shard: int,
    encoder: TextEncoder = bytes,
) -> DataFrame:
    """Return each ``doc`` whose encoded text has repeats, with their merged spans as ``runs``.

    Starts and ends are sorted separately; a merged span ends wherever an end precedes the next
    start.
    """
    chunker = _create_initial_chunker(min_length)
    pieces = _find_chunks_with_shared_anchors(
        _select_keyed_texts(docs), chunker, encoder
    )
    chunk_repeats = _find_chunk_repeats(pieces, chunker, pieces_per_shard)
    starts_sql = "filter(starts, (start, i) -> ifnull(get(ends, i - 1) < start, true))"
    ends_sql = "filter(ends, (stop, i) -> ifnull(stop < get(starts, i + 1), true))"
    spans = (
        _resolve_doc_positions(chunk_repeats, pieces)
        .groupBy("doc")
        .agg(expr("collect_set(struct(start, last_start + length AS end)) AS ranges"))
        .selectExpr(
            "doc",
            "sort_array(ranges.start) AS starts",
            "sort_array(ranges.end) AS ends",
        )
        .selectExpr(
            "doc",
            f"CAST(arrays_zip({starts_sql}, {ends_sql}) AS {_SPANS_TYPE}) AS runs",
        )
    )
    return materialize(spans, "removed")


def _find_chunk_repeats(
    pieces: DataFrame, chunker: PieceCutter, pieces_per_shard: int
) -> DataFrame:
    """Return the ``offset`` and ``length`` covered by repeats in each distinct chunk that has any.

    The distinct chunks of oversized shards are searched recursively as a separate corpus, with
    longer anchors. A chunk is therefore split only once, however many documents contain it.
    """

    def scan_ranges(final_chunks: DataFrame) -> DataFrame:
        return _scan(
            final_chunks,
            _iter_covered_ranges,
            "offset INT, length INT",
            chunker.min_length,
        )

    if (oversized := _find_oversized_shards(pieces, chunker, pieces_per_shard)) is None:
        return scan_ranges(pieces)
    by_chunk = pieces.join(oversized, "shard", "left_semi").groupBy(
        "shard", "piece", "bytes"
    )
    distinct_chunks = materialize(
        by_chunk.agg(expr("sum(size(starts)) > 1 AS copied")), "different"
    )
    subchunker = chunker.narrower()
    subchunks = _find_chunks_with_shared_anchors(
        distinct_chunks.selectExpr("piece doc", "bytes"), subchunker, bytes
    )
    repeat_bounds = (
        _resolve_doc_positions(
            _find_chunk_repeats(subchunks, subchunker, pieces_per_shard), subchunks
        )
        .groupBy(col("doc").alias("piece"))
        .agg(expr("min(start) AS start"), expr("max(last_start + length) AS stop"))
    )
    return (
        distinct_chunks.join(repeat_bounds, "piece", "left")
        .filter("copied OR start IS NOT NULL")
        .selectExpr(
            "shard",
            "piece",
            "if(copied, 0, start) AS offset",
            "if(copied, length(bytes), stop - start) AS length",
        )
        .unionByName(scan_ranges(pieces.join(oversized, "shard", "left_anti")))
    )


def _remove_spans(
    docs: DataFrame, spans: DataFrame, to_byte_spans: Callable[[Column, Column], Column]
) -> DataFrame:
    """Remove ``spans`` from their texts, using ``to_byte_spans`` to map them to byte offsets."""
    key_col = temp_column_name("doc")
    spans_col = temp_column_name("runs")
    bytes_col = temp_column_name("bytes")
    text, removed = col(bytes_col), col("removed")
    starts = array_prepend(removed["end"], 0)
    ends = array_append(removed["start"], F.length(text))
    parts = zip_with(
        starts, ends, lambda start, end: substring(text, start + 1, end - start)
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(spans.toDF(key_col, spans_col), key_col, "left")
        .withColumn(bytes_col, _text_bytes())
        .withColumn("removed", to_byte_spans(text, coalesce(spans_col, F.array())))
        .withColumns(
            {
                "kept_bytes": array_join(parts.cast("array<string>"), "").cast(
                    "binary"
                ),
                "kept_text": array_join(transform(parts, _decode_complete_chars), ""),
            }
        )
        .drop(key_col, spans_col, bytes_col)
    )


def _create_initial_chunker(min_length: int) -> PieceCutter:
    if min_length < 1:
        raise ValueError("min_length must be positive")
    return PieceCutter(min_length, anchor_length=max(min_length // 4, 1))


def _find_oversized_shards(
    pieces: DataFrame, chunker: PieceCutter, pieces_per_shard: int
) -> DataFrame | None:
    """Return shards with too many distinct chunks, or None if there are none that can be split."""
    if chunker.choices == 1:
        return None
    shard_sizes = pieces.groupBy("shard").agg(count_distinct("piece").alias("pieces"))
    oversized = materialize(
        shard_sizes.filter(col("pieces") > pieces_per_shard), "crowded"
    )
    return None if oversized.isEmpty() else oversized


def _build_candidate_chunks(
    docs: DataFrame, min_length: int, pieces_per_shard: int
) -> DataFrame:
    """Return all chunks that may contain a repeat, limiting the distinct chunks per shard."""
    chunker = _create_initial_chunker(min_length)
    pieces = _find_chunks_with_shared_anchors(_select_keyed_texts(docs), chunker, bytes)
    final_chunks = []
    while (
        oversized := _find_oversized_shards(pieces, chunker, pieces_per_shard)
    ) is not None:
        chunker = chunker.narrower()
        final_chunks.append(pieces.join(oversized, "shard", "left_anti"))
        pieces = _rechunk(pieces.join(oversized, "shard", "left_semi"), chunker)
    return reduce(DataFrame.unionByName, final_chunks, pieces)


def _find_chunks_with_shared_anchors(
    texts: DataFrame, chunker: PieceCutter, encoder: TextEncoder
) -> DataFrame:
    def compute_shards(batch: pa.Array) -> list:
        return [[chunker.shards(encoder(text)) for text in batch.to_pylist()]]

    def extract_chunks(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc, text, indices in rows:
            yield from (
                (doc, *chunk) for chunk in chunker.pieces(encoder(text), indices)
            )

    shards = map_texts(col("bytes"), compute_shards, "shards ARRAY<BIGINT>")["shards"]
    anchors = materialize(
        texts.select("doc", shards.alias("shards")), "anchors"
    ).select("doc", posexplode("shards").alias("number", "shard"))
    shared_shards = as_lookup(anchors.groupBy("shard").count().filter("count > 1"))
    chunk_indices = (
        anchors.join(shared_shards, "shard", "left_semi")
        .groupBy("doc")
        .agg(sort_array(collect_set("number")).alias("numbers"))
    )
    candidates = texts.join(materialize(chunk_indices, "wanted"), "doc")
    return materialize(map_rows(candidates, extract_chunks, _CHUNK_SCHEMA), "pieces")


def _rechunk(pieces: DataFrame, chunker: PieceCutter) -> DataFrame:
    def split_chunks(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc, *fields in rows:
            yield from ((doc, *subchunk) for subchunk in chunker.parts(Chunk(*fields)))

    return materialize(
        map_rows(pieces.select(_CHUNK_COLUMNS), split_chunks, _CHUNK_SCHEMA), "pieces"
    )


def _scan(pieces: DataFrame, report, columns: str, min_length: int) -> DataFrame:
    """Find each shard's maximal repeats and convert them to rows with the ``report`` callback."""

    def scan_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        for shard, chunks in groupby(rows, itemgetter(0)):
            # Two copies are enough to detect that a chunk is duplicated.
            chunks = [chunk for chunk in chunks for _ in range(min(chunk[-1], 2))]
            array, repeats = find_maximal_repeats(
                [chunk[2:4] for chunk in chunks], min_length
            )
            array = [(chunks[index][1], offset) for index, offset in array]
            yield from ((shard, *row) for row in report(array, repeats))

    distinct_chunks = pieces.groupBy("shard", "piece", "bytes", "anchor").agg(
        F.sum(size("starts"))
    )
    by_shard = distinct_chunks.repartition("shard").sortWithinPartitions("shard")
    return map_rows(by_shard, scan_partition, f"shard BIGINT, piece BINARY, {columns}")


def _iter_covered_ranges(
    array: list[tuple], repeats: list[LcpInterval]
) -> Iterator[tuple]:
    """Yield each chunk's repeated range. It is contiguous, as all repeats overlap at the anchor."""
    max_lengths = [0] * len(array)
    for depth, first, end, _ in reversed(repeats):
        max_lengths[first:end] = [depth] * (end - first)
    ranges: dict[bytes, tuple[int, int]] = {}
    for (digest, offset), length in zip(array, max_lengths):
        if length:
            start, end = ranges.get(digest, (offset, offset))
            ranges[digest] = min(start, offset), max(end, offset + length)
    return ((digest, start, end - start) for digest, (start, end) in ranges.items())


def _iter_occurrences(
    array: list[tuple], repeats: list[LcpInterval]
) -> Iterator[tuple]:
    for index, (depth, first, end, _) in enumerate(repeats):
        yield from (
            (digest, offset, depth, index) for digest, offset in {*array[first:end]}
        )


def _resolve_doc_positions(matches: DataFrame, pieces: DataFrame) -> DataFrame:
    """Convert a chunk-relative ``offset`` to positions in every ``doc`` containing the chunk.

    Each row represents the positions from ``start`` to ``last_start``, with stride ``step``.
    """
    positions = pieces.selectExpr(
        "shard", "piece", "doc", "step", "times", "explode(starts) origin"
    )
    return (
        matches.join(positions, ["shard", "piece"])
        .withColumn("start", expr("origin + offset"))
        .withColumn("last_start", expr("start + step * (times - 1)"))
    )


def _decode_complete_chars(part: Column) -> Column:
    """Decode UTF-8 bytes, dropping partial characters, which can only occur at either end."""
    text = part.cast("string")
    trimmed = btrim(make_valid_utf8(text), lit("\N{REPLACEMENT CHARACTER}"))
    return when(is_valid_utf8(text), text).otherwise(trimmed)
