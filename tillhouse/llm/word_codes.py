"""Encode texts as one fixed-width code per word, so byte length is proportional to word count.

Words are delimited by ASCII whitespace, and each code is a 42-bit hash. Only a code's first byte
has the high bit set, so matching byte sequences always have the same alignment within a code.
"""

from collections.abc import Iterable

import numpy as np

from tillhouse.llm.batches import SubstringHasher, mix64

CODE_WIDTH = 6

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


class WordEncoder:
    """Encodes a text's bytes as a sequence of word codes."""

    def __init__(self):
        self._hashes = SubstringHasher()

    def __call__(self, text: bytes) -> bytes:
        starts, ends = _find_word_bounds(text)
        hashes = self._hashes(np.frombuffer(text, np.uint8), starts, ends)
        hashes = mix64(hashes + ((ends - starts).astype(np.uint64) << 32))
        codes = hashes.view(np.uint8).reshape(-1, 8)[:, :CODE_WIDTH] & 0x7F
        codes[:, 0] |= 0x80
        return codes.tobytes()


def to_text_ranges(
    text: bytes, code_ranges: Iterable[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Map ranges in the encoded text to byte ranges in ``text``, trimmed to whole words."""
    starts, ends = _find_word_bounds(text)
    word_ranges = (
        (-(-start // CODE_WIDTH), end // CODE_WIDTH - 1) for start, end in code_ranges
    )
    return [
        (int(starts[first]), int(ends[last]))
        for first, last in word_ranges
        if first <= last
    ]


def _find_word_bounds(text: bytes) -> np.ndarray:
    in_word = _IS_WORD_BYTE.take(np.frombuffer(b" " + text + b" ", np.uint8))
    return np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
