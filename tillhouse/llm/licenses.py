"""Licence detection using the Dice coefficient of word bigrams.

A licence may span a whole document or a single line, so every *passage* (a sequence of consecutive
sentences or lines) is a candidate. Size filtering prunes nearly all comparisons: to reach a
coefficient t, a passage and a template must each share at least t / (2 - t) of their bigrams.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import map_texts
from tillhouse.llm.corpus import sanitize_text, expand_struct
from tillhouse.llm.license_templates import TEMPLATES

# Words treated as equivalent in licence text, mapped to their canonical form.
EQUIVALENT_WORDS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "project": "work",
    "program": "work",
    "library": "work",
    "owner": "holder",
    "v": "version",
    "https": "http",
}

_WORD = re.compile(r"[^\W\d_]+|\d+")
_PASSAGE_BREAK = re.compile(r"[.!?]\s+|\n")
_TOLERANCE_FACTOR = 1 - 1e-9
_MATCH_SCHEMA = "license STRING, dice DOUBLE, shared_bigrams INT, start INT, end INT"


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Scan each document's full ``text`` for licences, adding or replacing these columns:

    - ``matches``: passages whose similarity to a template meets the threshold, in document order,
      each with its licence, Dice coefficient, shared bigram count and character offsets. Overlaps
      are resolved by the highest number of shared minus unshared bigrams;
    - ``license`` and ``dice``: from the best match by the same metric, or the earliest on a tie.

    ``templates`` contains (licence name, text) pairs. Case, punctuation, comment markers and line
    wrapping are ignored, and every occurrence of a bigram counts. Texts without a licence,
    including null and empty ones, have no matches and a null ``license``.
    """
    scanner = _LicenseScanner(templates, threshold)

    def scan_batch(texts: pa.Array) -> list[list]:
        results = [scanner.matches(text) for text in texts.to_pylist()]
        return [
            [matches[0].license if matches else None for matches in results],
            [matches[0].dice if matches else None for matches in results],
            [sorted(matches, key=attrgetter("start")) for matches in results],
        ]

    schema = f"license STRING, dice DOUBLE, matches ARRAY<STRUCT<{_MATCH_SCHEMA}>>"
    return expand_struct(docs, map_texts(sanitize_text(), scan_batch, schema))


def normalised_words(text: str) -> list[str]:
    """Split text into normalised word and number tokens, treating version 2.0 as version 2."""
    words = _WORD.findall(text.lower().replace(".0", " "))
    return list(map(EQUIVALENT_WORDS.get, words, words))


class Match(NamedTuple):
    license: str
    dice: float
    shared_bigrams: int
    start: int
    end: int


class _Template(NamedTuple):
    size: int
    license: str
    bigrams: Counter


class _LicenseScanner:
    def __init__(self, templates: Iterable[tuple[str, str]], threshold: float):
        self._threshold = threshold
        self._least_share = threshold / (2 - threshold) * _TOLERANCE_FACTOR
        bigram_counts = (
            (name, Counter(pairwise(normalised_words(text))))
            for name, text in templates
        )
        parsed = (
            _Template(bigrams.total(), name, bigrams)
            for name, bigrams in bigram_counts
            if bigrams
        )
        self._templates = sorted(parsed, key=attrgetter("size"))
        self._holders: dict[tuple, list[int]] = {}
        for index, template in enumerate(self._templates):
            for bigram in template.bigrams.elements():
                self._holders.setdefault(bigram, []).append(index)

    def matches(self, text: str) -> list[Match]:
        """Greedily select non-overlapping licence matches and return them best first."""
        known_bigrams = self._holders.keys() & pairwise(normalised_words(text))
        hit_counts = Counter(
            index for bigram in known_bigrams for index in self._holders[bigram]
        )
        candidates = [
            self._templates[index]
            for index in sorted(hit_counts)
            if hit_counts[index] >= self._least_share * self._templates[index].size
        ]
        selected, covered = [], bytearray(len(text))
        for *_, match in sorted(self._passages(text, candidates)) if candidates else ():
            if covered.find(1, match.start, match.end) < 0:
                covered[match.start : match.end] = b"\1" * (match.end - match.start)
                selected.append(match)
        return selected

    def _passages(
        self, text: str, templates: list[_Template]
    ) -> Iterator[tuple[int, int, Match]]:
        """Yield each match that meets the threshold, prefixed with a best-first sort key."""
        words, spans, word_offsets = [], [], [0]
        for span in pairwise(
            [0, *(m.end() for m in _PASSAGE_BREAK.finditer(text)), len(text)]
        ):
            if span_words := normalised_words(text[slice(*span)]):
                words += span_words
                spans.append(span)
                word_offsets.append(len(words))
        cumulative_hits = [
            0,
            *accumulate(map(self._holders.__contains__, pairwise(words))),
        ]
        sizes = [template.size for template in templates]
        for first, (start, _) in enumerate(spans):
            for last in range(first, len(spans)):
                word_start = word_offsets[first]
                word_end = word_offsets[last + 1]
                size = word_end - word_start - 1
                hits = cumulative_hits[word_end - 1] - cumulative_hits[word_start]
                min_size = size * self._least_share
                if min_size > sizes[-1]:
                    break
                if hits < min_size:
                    continue
                bigrams = Counter(pairwise(words[word_start:word_end]))
                max_size = hits / self._least_share
                candidate_slice = slice(
                    bisect_left(sizes, min_size), bisect_right(sizes, max_size)
                )
                for template in templates[candidate_slice]:
                    overlap = (bigrams & template.bigrams).total()
                    total_size = size + template.size
                    if (dice := 2 * overlap / total_size) >= self._threshold:
                        match = Match(
                            template.license, dice, overlap, start, spans[last][1]
                        )
                        yield total_size - 3 * overlap, start, match
