"""Split texts into chunks so that identical windows always map to the same shard.

A window's *anchor* is its minimizer: the substring with the smallest hash, taking the leftmost on
ties. Consecutive windows with the same anchor form a *chunk* (also called a piece), and the
anchor's hash is the chunk's *shard*.
"""

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np

from tillhouse.llm.batches import SubstringHasher, run_bounds

_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_NARROWING_FACTOR = 8


class Chunk(NamedTuple):
    """Bytes that occur ``times`` times from each offset in ``starts``, with stride ``step``."""

    shard: int
    digest: bytes
    data: bytes
    anchor: int
    starts: list[int]
    step: int
    times: int


class PieceCutter:
    """Chunks texts using sliding windows of ``min_length`` bytes and fixed-length anchors."""

    def __init__(self, min_length: int, anchor_length: int):
        self.min_length = min_length
        self.anchor_length = anchor_length
        self.choices = min_length - anchor_length + 1
        self._hashes = SubstringHasher()

    def narrower(self) -> "PieceCutter":
        """Return a chunker with longer anchors, so that fewer chunks share an anchor."""
        return PieceCutter(
            self.min_length, self.min_length - (self.choices - 1) // _NARROWING_FACTOR
        )

    def shards(self, text: bytes) -> np.ndarray:
        """Return the shards of a text's chunks. A recurring shard is listed at least twice."""
        return self._layout(text)[:, 0]

    def pieces(
        self, text: bytes, indices: list[int] | slice = slice(None)
    ) -> Iterator[Chunk]:
        """Yield a text's distinct chunks, optionally only those at ``indices`` in ``shards``."""
        starts_by_chunk: dict[tuple, list[int]] = {}
        for shard, start, end, anchor, count in self._layout(text)[indices].tolist():
            starts_by_chunk.setdefault(
                (shard, text[start:end], anchor - start, count), []
            ).append(start)
        for (shard, data, anchor, count), starts in starts_by_chunk.items():
            digest = blake2b(data, digest_size=16).digest()
            step = len(data) - self.min_length + 1
            yield Chunk(shard, digest, data, anchor, starts, step, count)

    def parts(self, chunk: Chunk) -> Iterator[Chunk]:
        """Split a chunk into subchunks, with offsets relative to the original text."""
        for subchunk in self.pieces(chunk.data):
            offsets = [
                start + n * subchunk.step
                for start in subchunk.starts
                for n in range(subchunk.times)
            ]
            starts = [base + offset for base in chunk.starts for offset in offsets]
            yield subchunk._replace(starts=starts, step=chunk.step, times=chunk.times)

    def _layout(self, text: bytes) -> np.ndarray:
        """Return the text's chunks as rows of (shard, start, end, anchor, run length)."""
        data = np.frombuffer(text, np.uint8)
        blocks = [np.empty((0, 5), np.int64)]
        offset = 0
        while offset + self.min_length <= len(data):
            block = data[offset : offset + _WINDOW_BATCH_SIZE + 2 * self.min_length]
            rows = self._block_layout(block)
            if offset + len(block) < len(data):
                # The last chunk may extend past this block, so defer it to the next one.
                rows = rows[:-1]
            blocks.append(self._folded(block, rows) + (0, offset, offset, offset, 0))
            offset += int(rows[-1, 2]) - self.min_length + 1
        return np.concatenate(blocks)

    def _block_layout(self, data: np.ndarray) -> np.ndarray:
        count = len(data) - self.anchor_length + 1
        hashes = self._hashes(data, slice(count), slice(self.anchor_length, None))
        minima = hashes & ~_POSITION_MASK | np.arange(count, dtype=np.uint64)
        width = 1
        while step := min(width, self.choices - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        bounds = run_bounds(minima)
        starts = bounds[:-1]
        ends = bounds[1:] + self.min_length - 1
        anchors = (minima[starts] & _POSITION_MASK).astype(np.int64)
        shards = (hashes[anchors] + self.anchor_length).view(np.int64)
        return np.array([shards, starts, ends, anchors, np.ones_like(starts)]).T

    def _folded(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Run-length encode consecutive identical chunks, starting from the second in each run.

        Otherwise, a long run of a single character would produce one row per byte.
        """
        shards, starts, ends = rows.T[:3]
        if not (shards[2:] == shards[:-2]).any():
            return rows
        bounds = run_bounds(
            self._hashes(data, starts, ends).view(np.int64) + ends - starts
        )
        counts = np.ones(len(rows), np.int64)
        for run in np.flatnonzero(np.diff(bounds) > 2):
            first, last = bounds[run], bounds[run + 1] - 1
            segment = data[starts[first] : ends[last]]
            step = starts[first + 1] - starts[first]
            if np.array_equal(segment[step:], segment[:-step]):
                counts[first + 1], counts[first + 2 : last + 1] = last - first, 0
        return np.column_stack([rows[:, :-1], counts])[counts > 0]
