"""Byte-level BPE encoding and decoding, using a trie of the distinct words.

Dropping the last token of a word's encoding gives the encoding of the remaining prefix. A prefix is
therefore described by its *last token*: of all tokens that end there, the only one compatible with
the preceding last token, meaning that BPE leaves the pair unchanged (Berglund and van der Merwe,
2023). Each task traverses the trie of its words depth first and computes that token once per node,
however many words share the prefix.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import filterfalse, pairwise
from math import inf
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillhouse.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
)
from tillhouse.llm.bpe_words import WordSplitter
from tillhouse.llm.corpus import sanitize_text, expand_struct
from tillhouse.llm.suffix_array import common_prefix_length

# A task clears its word cache or its token-pair cache when it exceeds this many entries.
_MAX_REMEMBERED = 400_000
_BYTES_PER_TRIE = 2 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Tokens by id, merges in priority order, and special tokens that are never split."""

    tokens: list[bytes]
    merges: list[tuple[bytes, bytes]]
    special: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Read a byte-level BPE in the JSON format of the ``tokenizers`` library."""
        spec = json.loads(Path(path).read_bytes())
        model = spec["model"]
        splitter = spec["pre_tokenizer"] or {}
        added = spec["added_tokens"]
        options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], splitter.get("type")) != ("BPE", "ByteLevel")
            or spec["normalizer"]
            or splitter["add_prefix_space"]
            or not splitter.get("use_regex", True)
            or any(map(model.get, options))
            or any(
                token[flag]
                for token in added
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")

        # The file stores visible Latin-1 bytes as is, and maps the rest to U+0100 onwards.
        invisible = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        unicode_to_byte = dict(enumerate(invisible, start=256))

        def to_bytes(token: str) -> bytes:
            return token.translate(unicode_to_byte).encode("latin-1")

        special = {token["content"]: token["id"] for token in added}
        tokens = {
            i: to_bytes(token)
            for token, i in model["vocab"].items()
            if token not in special
        }
        tokens |= {i: token.encode() for token, i in special.items()}
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            [tokens.get(i, b"") for i in range(max(tokens) + 1)],
            [(to_bytes(left), to_bytes(right)) for left, right in merges],
            special,
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the token ``ids`` of each full ``text``, replacing any existing ``ids`` column.

    A null or empty text has no tokens. Special tokens are recognised in the text but never added.
    """
    codec = _Codec(vocabulary)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [codec.encode(texts)]

    return expand_struct(
        docs,
        map_texts(sanitize_text(), encode_batch, "ids ARRAY<INT>", _BYTES_PER_TRIE),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, replacing any existing column of that name.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    codec = _Codec(vocabulary)

    @arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return df.withColumn("decoded", decode_batch("ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encode`` and then ``decode``, without sending the ids to Spark and back in between."""
    codec = _Codec(vocabulary)

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    schema = "ids ARRAY<INT>, decoded STRING"
    return expand_struct(
        docs, map_texts(sanitize_text(), round_trip_batch, schema, _BYTES_PER_TRIE)
    )


class _Codec:
    """Encodes and decodes batches. Lookup tables are built lazily in each task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._splitter = WordSplitter(vocabulary.special)
        self._encoded: dict[bytes, bytes] = {}

    @cached_property
    def _trie_encoder(self) -> "TrieEncoder":
        return TrieEncoder(self.vocabulary)

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array([*self.vocabulary.tokens, b""], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        cache = self._encoded
        if len(cache) > _MAX_REMEMBERED:
            cache.clear()
        cache |= {
            token.encode(): _packed(i) for token, i in self.vocabulary.special.items()
        }
        words, text_offsets = self._splitter.split(texts)
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        cache.update(
            self._trie_encoder.encode(filterfalse(cache.__contains__, distinct))
        )
        encoded = pa.array(map(cache.__getitem__, distinct), pa.large_binary())
        data, word_starts = flatten_bytes(encoded.take(words.indices))
        return pa.ListArray.from_arrays(
            word_starts[text_offsets] // 4, data.view("<i4")
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        empty_id = len(self.vocabulary.tokens)
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        ids = np.where((ids < 0) | (ids > empty_id), empty_id, ids)
        data, token_starts = flatten_bytes(self._spellings.take(ids))
        text_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        texts = unflatten_bytes(data, token_starts[text_offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _packed(token: int) -> bytes:
    return token.to_bytes(4, "little")


class _Tail(NamedTuple):
    """The longest suffix read so far that is a token prefix. No later token can start before it."""

    text: bytes
    tokens: list[tuple[int, int, dict[int, bool]]]
    following: dict[int, "_Tail"]


class TrieEncoder:
    """Encodes many words at once, in time linear in the size of their trie."""

    def __init__(self, vocabulary: Vocabulary):
        ids = {token: i for i, token in enumerate(vocabulary.tokens)}
        self._lengths = [len(token) for token in vocabulary.tokens]
        self._packed = [_packed(i) for i in range(len(vocabulary.tokens))]
        # The tokens that BPE can produce, each with the rank and pair of the merge that creates it.
        self._ids = {bytes([byte]): ids[bytes([byte])] for byte in range(256)}
        self._origins = {i: (-1, i, i) for i in self._ids.values()}
        self._ranks: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(vocabulary.merges):
            pair = self._ids.get(left), self._ids.get(right)
            if None not in pair and self._stay_apart(*pair):
                self._ranks[pair] = rank
                self._ids[left + right] = ids[left + right]
                self._origins[ids[left + right]] = (rank, *pair)
        self._beginnings = {
            token[:n] for token in self._ids for n in range(len(token) + 1)
        }
        self._forget()

    def _forget(self) -> None:
        self._tails: dict[bytes, _Tail] = {}
        self._may_follow: dict[int, dict[int, bool]] = defaultdict(dict)
        self._verdicts = 0

    def encode(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Yield each distinct word with its token ids, packed as 32-bit integers."""
        if self._verdicts > _MAX_REMEMBERED:
            self._forget()
        tails, last_tokens = [self._tail(b"")], []
        for word, prefix_len in _trie_branches(words):
            del tails[prefix_len + 1 :], last_tokens[prefix_len:]
            tail = tails[prefix_len]
            for depth, byte in enumerate(word[prefix_len:], start=prefix_len):
                tail = tail.following.get(byte) or self._follow(tail, byte)
                for token, length, pair_cache in tail.tokens:
                    if length > depth:
                        break
                    prev_token = last_tokens[-length]
                    if (is_compatible := pair_cache.get(prev_token)) is None:
                        is_compatible = pair_cache[prev_token] = self._stay_apart(
                            prev_token, token
                        )
                        self._verdicts += 1
                    if is_compatible:
                        break
                tails.append(tail)
                last_tokens.append(token)
            yield word, self._read_back(last_tokens)

    def _follow(self, tail: _Tail, byte: int) -> _Tail:
        text = tail.text + bytes([byte])
        while text not in self._beginnings:
            text = text[1:]
        tail.following[byte] = self._tail(text)
        return tail.following[byte]

    def _tail(self, text: bytes) -> _Tail:
        """Return a tail with its suffix tokens, longest first, and their compatibility caches."""
        if text not in self._tails:
            suffixes = (self._ids.get(text[start:]) for start in range(len(text)))
            tokens = [
                (i, self._lengths[i], self._may_follow[i])
                for i in suffixes
                if i is not None
            ]
            self._tails[text] = _Tail(text, tokens, {})
        return self._tails[text]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE leaves two adjacent tokens unchanged.

        Undoes their merges in reverse order. At every step, the pair at the boundary must not have
        a merge that precedes the next merge within either token. Ties resolve leftmost first.
        """
        next_rank = inf
        while self._ranks.get((left, right), inf) >= next_rank:
            left_rank, _, left_end = self._origins[left]
            right_rank, right_start, _ = self._origins[right]
            if left_rank > right_rank:
                left, next_rank = left_end, left_rank
            elif right_rank >= 0:
                right, next_rank = right_start, right_rank + 1
            else:
                return True
        return False

    def _read_back(self, last_tokens: list[int]) -> bytes:
        ids, end = [], len(last_tokens)
        while end:
            token = last_tokens[end - 1]
            ids.append(self._packed[token])
            end -= self._lengths[token]
        return b"".join(reversed(ids))


def _trie_branches(words: Iterable[bytes]) -> Iterator[tuple[bytes, int]]:
    """Traverse the trie of the words depth first, yielding each word with its branching depth.

    In sorted order, each word branches off the previous word's path, so the trie needs no
    pointers: the bytes after the common prefix are the word's new nodes.
    """
    for prev_word, word in pairwise([b"", *sorted(words)]):
        yield word, common_prefix_length(prev_word, word)
