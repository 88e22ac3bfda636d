"""Find maximal repeats with a stack scan of an enhanced suffix array (Abouelhoda et al., 2004).

Each task runs this on one shard of ``repeats``: a small set of text segments that all contain the
same anchor string.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Marks a left-diverse interval: its suffixes follow different bytes, or one starts a segment.
DIVERSE = -1


class LcpInterval(NamedTuple):
    """An LCP interval tree node: suffixes ranked ``[first, end)`` share a ``depth``-byte prefix."""

    depth: int
    first: int
    end: int
    left: int


def common_prefix_length(left: bytes, right: bytes) -> int:
    min_length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:min_length]) ^ int.from_bytes(right[:min_length])
    return min_length - (diff_bits.bit_length() + 7) // 8


def iter_lcp_intervals(
    suffixes: Sequence[bytes], preceding_bytes: Sequence[int]
) -> Iterator[LcpInterval]:
    """Yield the longest common prefix (LCP) intervals of sorted suffixes in post-order.

    ``left`` is the byte that precedes all of an interval's suffixes, or ``DIVERSE``.
    """
    lcp_array = [common_prefix_length(*pair) for pair in pairwise(suffixes)] + [-1]
    stack: list[tuple[int, int, int]] = []
    for rank, (lcp, left_byte) in enumerate(zip(lcp_array, preceding_bytes)):
        first = rank
        while stack and stack[-1][0] >= lcp:
            depth, first, prev_left_byte = stack.pop()
            left_byte = left_byte if left_byte == prev_left_byte else DIVERSE
            if depth > lcp:
                yield LcpInterval(depth, first, rank + 1, left_byte)
        stack.append((lcp, first, left_byte))


def find_maximal_repeats(
    segments: Sequence[tuple[bytes, int]], min_length: int
) -> tuple[list[tuple[int, int]], list[LcpInterval]]:
    """Find the maximal repeats in segments, each given as (text, offset of the shared anchor).

    Returns the suffix array as (segment index, offset) pairs, and one interval per repeat that
    covers all of its occurrences. Intervals are right-maximal by construction, so an interval is a
    maximal repeat if it is also left-maximal.
    """
    entries = sorted(
        (segments[segment_idx][0][offset:], segment_idx, offset)
        for segment_idx, offset in _iter_candidate_starts(segments)
        if len(segments[segment_idx][0]) - offset >= min_length
    )
    suffix_array = [(segment_idx, offset) for _, segment_idx, offset in entries]
    preceding_bytes = [
        segments[idx][0][offset - 1] if offset else DIVERSE
        for idx, offset in suffix_array
    ]
    intervals = iter_lcp_intervals(
        [suffix for suffix, _, _ in entries], preceding_bytes
    )
    return suffix_array, [
        node for node in intervals if node.depth >= min_length and node.left == DIVERSE
    ]


def _iter_candidate_starts(
    segments: Sequence[tuple[bytes, int]],
) -> Iterator[tuple[int, int]]:
    """Yield the suffix starts where segments diverge when read backwards from the anchor.

    Every repeat covers the anchor, so a maximal repeat can only start at these positions.
    """
    reversed_prefixes = sorted(
        (text[:anchor][::-1], idx) for idx, (text, anchor) in enumerate(segments)
    )
    for node in iter_lcp_intervals(
        [prefix for prefix, _ in reversed_prefixes], [DIVERSE] * len(segments)
    ):
        for prefix, segment_idx in reversed_prefixes[node.first : node.end]:
            yield segment_idx, len(prefix) - node.depth
