r"""Vectorised pre-tokenisation that splits batches of texts into words for byte-level BPE.

Word boundaries are derived from the classes of adjacent characters and match the standard pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

from tillhouse.llm.batches import (
    code_points,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    run_bounds,
)

# Suffixes that form a single word with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SIGN, _LETTER, _NUMBER, _SPACE = range(4)
_CODE_POINTS = 0x110000


class WordSplitter:
    """Splits texts by the pattern, keeping each of the ``special_tokens`` as one word."""

    def __init__(self, special_tokens: Iterable[str]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        classes = _get_character_classes()
        bounds = run_bounds(classes)
        self._class_runs = classes[bounds[:-1]], np.diff(bounds)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts as bytes, and each text's offset into those words."""
        strings = texts.to_pylist()
        text_starts = lengths_to_offsets([len(text) for text in strings])
        special_spans = [
            (start + match.start(), start + match.end())
            for start, text in zip(text_starts, strings)
            for match in self._special.finditer(text)
        ]
        hard_boundaries = np.zeros(text_starts[-1] + 1, bool)
        hard_boundaries[text_starts] = True
        hard_boundaries[np.array(special_spans, np.intp)] = True
        is_word_start = self._cuts(code_points("".join(strings)), hard_boundaries)
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False

        data, _ = flatten_bytes(texts)
        character_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        word_starts = np.flatnonzero(is_word_start)
        words = unflatten_bytes(data, character_starts[word_starts])
        return words, np.searchsorted(word_starts, text_starts)

    def _cuts(self, characters: np.ndarray, hard_boundaries: np.ndarray) -> np.ndarray:
        """Return a boolean mask of word starts. Words never cross ``hard_boundaries``."""
        classes = np.repeat(*self._class_runs).take(characters)
        is_word_start = hard_boundaries.copy()
        is_word_start[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word. A plain space joins that word.
        is_space = classes == _SPACE
        precedes_word = is_space[:-1] & ~is_space[1:] & ~hard_boundaries[1:-1]
        is_word_start[:-2] |= precedes_word
        is_word_start[1:-1] &= ~(precedes_word & (characters[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_word_start[:-1] & (characters == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[~hard_boundaries[matches + offset]]
                matches = matches[characters[matches + offset] == ord(letter)]
            is_word_start[matches + 1] = False
            is_word_start[matches + 1 + len(suffix)] = True
        return is_word_start


def _get_character_classes() -> np.ndarray:
    """Return the character class of every code point.

    Unicode versions differ on what counts as a letter, so this uses the regex engine of
    ``tokenizers``, the library that the vocabulary files come from.
    """
    all_chars = (
        np.r_[0:0xD800, 0xE000:_CODE_POINTS].astype("<u4").tobytes().decode("utf-32-le")
    )
    classes = np.full(_CODE_POINTS, _SIGN, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}"), (_SPACE, r"\s")):
        classes[
            code_points(Replace(Regex(f"[^{pattern}]+"), "").normalize_str(all_chars))
        ] = kind
    return classes
