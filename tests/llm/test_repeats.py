import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import count_distinct, lit

from tests.llm.support import create_documents_df, generate_text
from tests.support import assert_same_rows, to_dicts, read_dicts
from tillhouse.llm import jobs, repeats
from tillhouse.llm.piece_cutter import PieceCutter
from tillhouse.llm.suffix_array import find_maximal_repeats


def brute_force_byte_dedup(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes by counting all sliding windows."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(t[i : i + length]) for t in texts for i in range(len(t) - length + 1)
    )
    results = []
    for text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                removal_mask[i : i + length] = b"\1" * length
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            ([{"start": span[0], "end": span[-1] + 1} for span in spans], kept_bytes)
        )
    return results


def assert_byte_dedup(spark, rows, length, **options):
    result = repeats.remove_repeats(create_documents_df(spark, rows), length, **options)
    expected = brute_force_byte_dedup([text for _, text in rows], length)
    assert_same_rows(
        result.select("doc_id", "text", "removed", "kept_bytes"),
        [(*row, *expected_values) for row, expected_values in zip(rows, expected)],
    )


@given(st.lists(st.tuples(*[st.text("ab", max_size=5)] * 2), max_size=6))
def test_scan_finds_all_maximal_repeats_and_occurrences(contexts):
    chunks = [(f"{left}#{right}".encode(), len(left)) for left, right in contexts]
    occurrences = defaultdict(set)
    for chunk_index, (text, _) in enumerate(chunks):
        for start in range(len(text)):
            for end in range(start + 6, len(text) + 1):
                occurrences[text[start:end]].add((chunk_index, start))
    expected = {
        (len(substring), frozenset(positions))
        for substring, positions in occurrences.items()
        if len(positions) > 1
        and not any(
            substring in o and substring != o and len(occurrences[o]) == len(positions)
            for o in occurrences
        )
    }
    suffix_array, nodes = find_maximal_repeats(chunks, 6)
    assert {
        (node.depth, frozenset(suffix_array[node.first : node.end])) for node in nodes
    } == expected


@pytest.mark.parametrize("length, pieces_per_shard", [(14, 512), (14, 1), (1, 512)])
def test_byte_dedup_matches_brute_force_on_small_alphabet(
    spark, length, pieces_per_shard
):
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices("aabé", k=rng.randrange(120)))) for i in range(80)]
    assert_byte_dedup(spark, rows, length, pieces_per_shard=pieces_per_shard)


def test_skewed_shards_are_split_without_missing_repeats(spread_out):
    rng = random.Random(2)
    passage = generate_text(rng, 90)
    rare_passage = generate_text(rng, 30)
    rows = [
        (i, generate_text(rng, 40) + passage * (i % 3 == 0) + generate_text(rng, 40))
        for i in range(120)
    ]
    rows += [
        (
            200 + i,
            generate_text(rng, 9)
            + passage[-300:]
            + rare_passage
            + generate_text(rng, 9),
        )
        for i in range(2)
    ]
    assert_byte_dedup(spread_out, rows, 400, pieces_per_shard=4)
    chunks = repeats._build_candidate_chunks(
        create_documents_df(spread_out, rows), 400, 4
    )
    distinct_counts = chunks.groupBy("shard").agg(count_distinct("piece").alias("n"))
    assert distinct_counts.filter("n > 4").isEmpty()


def test_duplicate_documents_add_no_chunks_when_splitting_skewed_shard(
    spark, monkeypatch
):
    rng = random.Random(12)
    passage = generate_text(rng, 90)
    texts = [
        generate_text(rng, 40) + passage + generate_text(rng, 40) for _ in range(12)
    ]
    original_materialize = repeats.materialize
    original_scan = repeats._scan
    chunk_counts = []

    def materialize_spy(df, label):
        materialized_df = original_materialize(df, label)
        if label == "pieces":
            chunk_counts[-1].append(materialized_df.count())
        return materialized_df

    def scan_with_size_check(chunks, *args):
        distinct_counts = chunks.groupBy("shard").agg(
            count_distinct("piece").alias("n")
        )
        assert distinct_counts.filter("n > 11").isEmpty()
        return original_scan(chunks, *args)

    monkeypatch.setattr(repeats, "materialize", materialize_spy)
    monkeypatch.setattr(repeats, "_scan", scan_with_size_check)
    for copies in (1, 30):
        chunk_counts.append([])
        assert_byte_dedup(
            spark, list(enumerate(texts + texts[:1] * copies)), 400, pieces_per_shard=11
        )
    (_, *one_copy_counts), (_, *many_copy_counts) = chunk_counts
    assert one_copy_counts and one_copy_counts == many_copy_counts


def test_byte_dedup_handles_edge_cases_and_400_byte_boundary(spark):
    rng = random.Random(3)
    at_threshold, below_threshold, duplicate_text = (
        rng.randbytes(300).hex()[:size] for size in (400, 399, 500)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"<{at_threshold}>"),
        (None, f"({at_threshold})"),
        (None, f"<{below_threshold}>"),
        (4, f"({below_threshold})"),
        (4, duplicate_text[:250]),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, "x" * 400),
        (7, "y" * 401),
        (
            8,
            generate_text(rng, 12_000)
            + "to and fro " * 20_000
            + generate_text(rng, 6_000) * 2,
        ),
    ]
    assert_byte_dedup(spark, rows, 400)
    assert_byte_dedup(spark, [], 400)


def test_preserves_extra_columns_and_drops_partial_utf8_characters_from_text(spark):
    shared = "0123456789"
    docs = create_documents_df(spark, [(1, f"aé{shared}éb"), (2, f"cũ{shared}èd")])
    docs = docs.withColumns(
        {name: lit("mine") for name in ("doc", "bytes", "removed", "start")}
    )
    result = repeats.remove_repeats(docs, 10).select(
        "kept_bytes", "kept_text", "doc", "start"
    )
    assert_same_rows(
        result,
        [(b"a\xc3\xa9b", "ab", "mine", "mine"), (b"c\xc5\xa8d", "cd", "mine", "mine")],
    )


def test_removes_thousands_of_spans_from_long_text(spark):
    rng = random.Random(5)
    passage = rng.randbytes(40).hex()
    assert_byte_dedup(
        spark, [(1, passage.join(rng.randbytes(100).hex() for _ in range(8000)))], 80
    )


def generate_repetitive_text(rng: random.Random, n_runs: int) -> str:
    """Generate runs of short patterns, some too short to repeat a window and some much longer."""
    patterns = (
        "".join(rng.choices("ab\0é", k=rng.randint(1, 6))) for _ in range(n_runs)
    )
    return "".join(pattern * rng.choice([1, 3, 7, 30]) for pattern in patterns)


@pytest.mark.parametrize("pieces_per_shard", [512, 1])
def test_byte_dedup_matches_brute_force_on_periodic_text(spark, pieces_per_shard):
    rng = random.Random(8)
    rows = [(i, generate_repetitive_text(rng, 5)) for i in range(40)] + [
        (40, generate_repetitive_text(rng, 2000))
    ]
    assert_byte_dedup(spark, rows, 24, pieces_per_shard=pieces_per_shard)


@pytest.mark.parametrize("unit", [b"\0", b"a", b"ha ", b"to and fro "])
def test_long_periodic_run_yields_few_chunks_covering_each_window_once(unit):
    text = b"<" + unit * (3_000_000 // len(unit)) + b">"
    cutter = PieceCutter(400, 100)
    assert len(cutter.shards(text)) < 1000
    occurrences = (
        (start, chunk) for chunk in cutter.pieces(text) for start in chunk.starts
    )
    n_windows = 0
    for start, chunk in sorted(occurrences):
        assert start == n_windows
        n_windows += chunk.step * chunk.times
        assert text.startswith(chunk.data, start) and text.endswith(
            chunk.data, 0, n_windows + 399
        )
    assert n_windows == len(text) - 399


def brute_force_word_dedup(texts: list[str | None], ngram_size: int) -> list[str]:
    """Return each text with repeats removed by counting all n-grams of ``ngram_size`` words."""
    words_by_doc = [list(re.finditer(r"\S+", text or "", re.ASCII)) for text in texts]
    ngrams_by_doc = [
        list(zip(*([word[0] for word in words[k:]] for k in range(ngram_size))))
        for words in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    results = []
    for text, words, ngrams in zip(texts, words_by_doc, ngrams_by_doc):
        removed = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(ngram_size)
        }
        chars = list(text or "")
        for i in removed:
            start = words[i].start()
            end = words[i + 1].start() if i + 1 in removed else words[i].end()
            chars[start:end] = [""] * (end - start)
        results.append("".join(chars))
    return results


def assert_word_dedup(spark, rows, ngram_size, **options) -> list[str]:
    result = repeats.remove_repeated_words(
        create_documents_df(spark, rows), ngram_size, **options
    )
    expected = brute_force_word_dedup([text for _, text in rows], ngram_size)
    assert_same_rows(
        result.select("doc_id", "kept_text"),
        [(row[0], kept_text) for row, kept_text in zip(rows, expected)],
    )
    return expected


@pytest.mark.parametrize("count, pieces_per_shard", [(7, 512), (7, 1)])
def test_word_dedup_matches_brute_force_on_small_vocabulary(
    spark, count, pieces_per_shard
):
    rng = random.Random(6)
    tokens = [
        word + separator
        for word in ("a", "bé", "a" * 30)
        for separator in (" ", "\n", " \t")
    ]
    rows = [(i, "".join(rng.choices(tokens, k=rng.randrange(40)))) for i in range(80)]
    assert_word_dedup(spark, rows, count, pieces_per_shard=pieces_per_shard)


def test_word_dedup_handles_edge_cases_and_50_word_boundary(spark):
    rng = random.Random(7)
    at_threshold, below_threshold = (
        " ".join(rng.choices("abcdefgh", k=count)) for count in (50, 49)
    )
    duplicate_text = generate_text(rng, 60)
    rows = [
        (1, f"one {at_threshold} two"),
        (None, at_threshold.replace(" ", "\n")),
        (2, f"one {below_threshold} two"),
        (2, f"six {below_threshold} ten"),
        (3, None),
        (4, " " * 200),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, f"{generate_text(rng, 9_000)} {'to and fro ' * 5_000} {'x' * 100_000}"),
    ]
    assert assert_word_dedup(spark, rows, 50)[:4] == [
        "one  two",
        "",
        rows[2][1],
        rows[3][1],
    ]
    assert_word_dedup(spark, [], 50)


def test_groups_contain_full_passages_and_all_occurrences(spark):
    rng = random.Random(4)
    long_text = rng.randbytes(1500).hex()
    short_text = rng.randbytes(210).hex()
    rows = [
        (1, f"A{long_text}B{short_text}"),
        (2, f"CC{long_text}D{long_text}"),
        (3, f"{short_text}E"),
        (4, generate_text(rng, 99)),
    ]
    groups = defaultdict(set)
    for row in to_dicts(repeats.find_repeat_groups(create_documents_df(spark, rows))):
        group_key = row["group_id"], row["length"], row["n_occurrences"]
        groups[group_key].add((row["doc_id"], row["start"]))
    assert {key[1:]: positions for key, positions in groups.items()} == {
        (3000, 3): {(1, 1), (2, 2), (2, 3003)},
        (420, 2): {(1, 3002), (3, 0)},
    }


def collect_repeat_groups(
    spark, texts: list[str | None], length: int, **options
) -> list[tuple]:
    """Return a (length, sorted occurrences) tuple for each repeat group."""
    groups = defaultdict(list)
    groups_df = repeats.find_repeat_groups(
        create_documents_df(spark, enumerate(texts)), length, **options
    )
    for row in to_dicts(groups_df):
        group_key = row["group_id"], row["length"], row["n_occurrences"]
        groups[group_key].append((row["doc_id"], row["start"]))
    assert all(count == len(positions) for (_, _, count), positions in groups.items())
    return sorted(
        (size, tuple(sorted(positions))) for (_, size, _), positions in groups.items()
    )


def test_passage_is_not_split_when_its_substring_repeats_elsewhere(spark):
    passage = random.Random(9).randbytes(3000).hex()
    texts = [
        f"<{passage}>",
        passage,
        f"({passage[500:3000]})",
        f"[{passage[-900:]}]",
        None,
        "",
    ]
    assert collect_repeat_groups(spark, texts, 400) == [
        (900, ((0, 5101), (1, 5100), (3, 1))),
        (2500, ((0, 501), (1, 500), (2, 1))),
        (6000, ((0, 1), (1, 0))),
    ]
    assert collect_repeat_groups(spark, [], 400) == []


def test_groups_match_brute_force_maximal_repeats(spread_out):
    rng = random.Random(10)
    shared = "".join(rng.choices("ab", k=90))
    spans = (sorted(rng.sample(range(90), 2)) for _ in range(25))
    texts = [
        generate_repetitive_text(rng, 1)[:40]
        + shared[a:b]
        + generate_repetitive_text(rng, 1)[:40]
        for a, b in spans
    ]
    encoded = [text.encode() for text in texts]
    occurrences = defaultdict(list)
    for doc_id, text in enumerate(encoded):
        for start in range(len(text)):
            for end in range(start + 12, len(text) + 1):
                occurrences[text[start:end]].append((doc_id, start))

    def is_maximal(substring: bytes, positions: list[tuple]) -> bool:
        left_contexts = {encoded[n][:start][-1:] or n for n, start in positions}
        right_contexts = {
            encoded[n][start + len(substring) :][:1] or n for n, start in positions
        }
        return len(left_contexts) > 1 and len(right_contexts) > 1

    maximal_repeats = {
        (len(s), tuple(positions)): s
        for s, positions in occurrences.items()
        if is_maximal(s, positions)
    }
    repeats_with_exclusive_window = {
        (size, positions)
        for (size, positions), substring in maximal_repeats.items()
        if any(
            len(occurrences[substring[i : i + 12]]) == len(positions)
            for i in range(size - 11)
        )
    }
    actual = collect_repeat_groups(spread_out, texts, 12, pieces_per_shard=8)
    assert len(set(actual)) == len(actual) >= 30
    assert repeats_with_exclusive_window <= set(actual) <= set(maximal_repeats)


def test_job_matches_brute_force(spark, small_dir):
    docs = read_dicts(small_dir, "documents")
    expected = [
        (
            d["doc_id"],
            (n := len(d["text"].encode())),
            n - len(kept_bytes),
            len(spans),
            digest(kept_bytes),
        )
        for d, (spans, kept_bytes) in zip(
            docs, brute_force_byte_dedup([d["text"] for d in docs], 400)
        )
    ]
    expected = [
        row + stats
        for row, stats in zip(
            expected, compute_word_dedup_stats([d["text"] for d in docs])
        )
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(jobs.repeated_passages(spark, small_dir), expected)


def test_job_reports_word_level_repeats_under_400_bytes(spark, tmp_path):
    rng = random.Random(11)
    short_text = " ".join(rng.choices("abcdefgh", k=60))
    duplicate_text = generate_text(rng, 90)
    unique_text = generate_text(rng, 90)
    first = f"one {short_text} two"
    second = f"six {short_text} ten"
    size = len(duplicate_text.encode())
    rows = [
        (1, first),
        (None, second),
        (None, unique_text),
        (1, None),
        (2, duplicate_text),
        (2, duplicate_text),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    empty_digest = digest(b"")
    unique_digest = digest(unique_text.encode())
    assert_same_rows(
        jobs.repeated_passages(spark, str(tmp_path)),
        [
            (1, 127, 0, 0, digest(first.encode()), 119, 1, digest(b"one  two")),
            (None, 127, 0, 0, digest(second.encode()), 119, 1, digest(b"six  ten")),
            (None, len(unique_text.encode()), 0, 0, unique_digest, 0, 0, unique_digest),
            (1, 0, 0, 0, empty_digest, 0, 0, empty_digest),
            *[(2, size, size, 1, empty_digest, size, 1, empty_digest)] * 2,
        ],
    )


def compute_word_dedup_stats(texts: list[str]) -> list[tuple]:
    """Return each text's removed byte count, span count and output digest for 50-word dedup."""
    words_by_doc = [text.encode().split() for text in texts]
    ngrams_by_doc = [
        list(zip(*(words[k:] for k in range(50)))) for words in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    stats = []
    for text, ngrams, kept_bytes in zip(
        texts, ngrams_by_doc, map(str.encode, brute_force_word_dedup(texts, 50))
    ):
        removed = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(50)
        }
        n_spans = sum(i - 1 not in removed for i in removed)
        stats.append(
            (len(text.encode()) - len(kept_bytes), n_spans, digest(kept_bytes))
        )
    return stats


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
