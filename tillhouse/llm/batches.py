"""Convert between Spark's Arrow batches and NumPy arrays or tuples, in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_HASH_BASE = 0x9E3779B97F4A7C15
_BYTES_PER_OUTPUT_BATCH = 4 << 20


def map_texts(
    texts: Column,
    func: Callable[[pa.Array], Iterable],
    schema: str,
    max_bytes: int = 1 << 20,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, returning one struct per text.

    ``func`` receives about ``max_bytes`` of texts at a time and returns one column per field.
    """
    fields = list(to_arrow_schema(StructType.fromDDL(schema)))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch, max_bytes):
                columns = [
                    pa.array(c, field.type) for c, field in zip(func(chunk), fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # The UDF is deterministic, but marking it nondeterministic stops Spark from evaluating it twice
    # when its result is filtered.
    return arrow_udf(apply, schema).asNondeterministic()(texts)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply a generator function to each partition, passing the rows as tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(c, field.type) for c, field in zip(zip(*rows), arrow_schema)
        ]
        return pa.record_batch(columns, schema=arrow_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(iter_rows(batches)):
            buffer.append(row)
            buffer_bytes += (
                sum(
                    len(value) if isinstance(value, bytes | str) else 0 for value in row
                )
                + 400
            )
            if buffer_bytes >= _BYTES_PER_OUTPUT_BATCH:
                yield to_record_batch(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return df.mapInArrow(apply, schema)


def iter_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each at most ``max_bytes`` plus one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    for start, end in pairwise(run_bounds(end_offsets // max_bytes)):
        yield texts.slice(start, end - start)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``flatten_bytes``. Offsets are in elements of ``data``, regardless of item size."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class SubstringHasher:
    """Compute polynomial hashes of substrings from prefix sums, in constant time per substring."""

    def __init__(self):
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def __call__(
        self, data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        if len(self._powers) <= len(data):
            self._powers, self._inverse_powers = (
                np.cumprod(np.full(len(data) + 1, base, np.uint64))
                for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
            )
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        return (prefix_sums[ends] - prefix_sums[starts]) * self._inverse_powers[starts]
