import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import create_documents_df, generate_text, words
from tests.support import assert_same_rows, read_dicts
from tillhouse.llm import jobs, near_duplicates
from tillhouse.llm.dart_minhash import signature
from tillhouse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates


def brute_force_clusters(rows: list[tuple[int, str]]) -> list[tuple]:
    def count_shingles(text):
        tokens = text.lower().split()
        return Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))

    shingle_counts = {doc_id: count_shingles(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingle_counts}
    for (left_id, left), (right_id, right) in combinations(shingle_counts.items(), 2):
        intersection = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        if 5 * intersection >= 4 * (left.total() + right.total() - intersection):
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, min(cluster), doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    ]


def apply_random_edits(rng, original: list[str], n_edits: int) -> list[str]:
    edited = list(original)
    for word in words(rng, n_edits):
        edited[rng.randrange(len(edited))] = word
    return edited


@pytest.mark.parametrize("scale", [1e-4, 1, 7, 1e6])
def test_signature_match_rate_approximates_weighted_jaccard(scale):
    rng = np.random.default_rng(1)
    elements = rng.integers(0, 2**64, 40, np.uint64)
    weights_a, weights_b = rng.random((2, 40)) * scale
    match_rate = np.mean(
        signature(elements, weights_a, 4096) == signature(elements, weights_b, 4096)
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert match_rate == pytest.approx(similarity, abs=0.03)


def test_clusters_near_threshold_match_brute_force(spread_out):
    rng = random.Random(2)
    variants = [words(rng, 120)]
    for _ in range(150):
        variants.append(
            apply_random_edits(rng, rng.choice(variants[:8]), rng.randint(1, 5))
            + words(rng, 2)
        )
    passage = words(rng, 80)
    prefixed_texts = [passage + words(rng, rng.randrange(6, 40)) for _ in range(100)]
    rows = [
        (i, " ".join(text))
        for i, text in enumerate(variants + prefixed_texts + variants[:9])
    ]
    expected = brute_force_clusters(rows)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 200
    assert_same_rows(
        cluster_near_duplicates(create_documents_df(spread_out, rows)), expected
    )


def test_finds_similar_pairs_in_bucket_with_unrelated_documents(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "signature", lambda *_: np.zeros(125, np.uint64)
    )
    rng = random.Random(3)
    texts = [words(rng, 100) for _ in range(20)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:10]] + [["short"]]
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    assert_same_rows(
        cluster_near_duplicates(create_documents_df(spark, rows)),
        brute_force_clusters(rows),
    )


def test_candidate_pair_count_is_linear_for_skewed_buckets(spark, monkeypatch):
    pair_counts = []
    original_links = near_duplicates._links

    def links_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_links(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    rng = random.Random(4)
    original = words(rng, 150)
    passage = words(rng, 100)
    texts = [apply_random_edits(rng, original, 1) for _ in range(600)]
    texts += [passage + words(rng, 40) for _ in range(600)]
    result = cluster_near_duplicates(
        create_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    assert result.filter("kept").count() == 601
    assert sum(pair_counts) < 20 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    first, second = ([f"{letter}{i}" for i in range(104)] for letter in "ab")
    rows = list(enumerate(map(" ".join, [first, first[:84], second, second[:83]])))
    result = cluster_near_duplicates(create_documents_df(spark, rows)).select(
        "doc_id", "class_id"
    )
    assert_same_rows(result, [(0, 0), (1, 0), (2, 2), (3, 3)])


def test_keeps_one_row_per_cluster_for_edge_cases(spark):
    long_text = generate_text(random.Random(5), 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (None, "Two  words"),
        (4, "two words"),
        (4, "other"),
    ]
    rows += [
        (5, "twice", "a"),
        (5, "twice", "b"),
        (None, "alone"),
        (7, long_text),
        (6, long_text + " end"),
    ]
    rows += [(8, "la " * 50_000), (9, "la " * 45_000), (10, "la " * 9)]
    docs = create_documents_df(spark, rows).withColumns(
        {c: lit(c) for c in ("doc", "node", "kept")}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(doc_id, None) for doc_id in (1, 3, 4, 4, None, 6, 8, 10)] + [(5, "a")]
    assert_same_rows(deduplicated_df.select("doc_id", "lang"), expected)
    counts = cluster_near_duplicates(docs).groupBy("kept").count()
    assert_same_rows(
        counts, [(True, len(expected)), (False, len(rows) - len(expected))]
    )
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, small_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_dicts(small_dir, "documents")]
    assert_same_rows(
        jobs.near_duplicate_documents(spark, small_dir), brute_force_clusters(rows)
    )
