import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import create_documents_df, generate_text, words
from tests.support import to_dicts, create_df, read_dicts
from tillhouse.llm import jobs, toxicity
from tillhouse.llm.string_kernel import NystroemFeatureMap, SubsequenceKernel

# Nonsense words used in place of real insults.
INSULTS = ["grawlix", "zounderfy", "quogwump"]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


@pytest.fixture(scope="module")
def sentences():
    rng = random.Random(1)
    rows = []
    for i in range(600):
        sentence = words(rng, 12) + [rng.choice(INSULTS)] * (i % 5 == 0)
        rows.append((" ".join(rng.sample(sentence, len(sentence))) + ".", i % 5 == 0))
    return rows


@pytest.fixture(scope="module")
def model(spark, sentences):
    return toxicity.train(
        create_df(spark, "text STRING, toxic BOOLEAN", sentences), landmarks=64
    )


def scores(spark, model, texts):
    result = toxicity.score(
        create_documents_df(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    return [row["score"] for row in to_dicts(result)]


def test_kernel_counts_gap_weighted_common_subsequences():
    def extract_features(word):
        padded, weights, sum_squares = f"^{word}$", Counter(), 0
        for length in (3, 4):
            for indices in combinations(range(len(padded)), length):
                if (gap := indices[-1] - indices[0] + 1 - length) <= 2:
                    weights["".join(padded[i] for i in indices)] += 0.7**gap
                    sum_squares += 0.49**gap
        return Counter(
            {key: value / sum_squares**0.5 for key, value in weights.items()}
        )

    strings = ["grawlix", "graawlix", "gralix", "banana", "é"]
    vectors = [extract_features(string) for string in strings]
    expected = [[sum(a[key] * b[key] for key in a) for b in vectors] for a in vectors]
    encoded = pa.array([string.encode("utf-32-le") for string in strings])
    embeddings = NystroemFeatureMap(SubsequenceKernel(), encoded).coordinates(encoded)
    np.testing.assert_allclose(embeddings @ embeddings.T, expected, atol=1e-4)


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "GRAWLIX",
        "graawlix",
        "zoundxerfy",
        "quogwmp",
        "g.r.a.w.l.i.x",
        "q u o g w u m p",
    ]
    rng = random.Random(2)
    texts = [
        f"{generate_text(rng, 9)}, {word}! {generate_text(rng, 9)}"
        for word in [*obfuscated, "zoun-der*fy"]
    ]
    assert min(scores(spark, model, texts)) >= jobs.TOXICITY_THRESHOLD
    assert (
        max(scores(spark, model, [generate_text(rng, 200) for _ in range(50)]))
        < jobs.TOXICITY_THRESHOLD
    )


def test_scores_long_texts_without_truncation_or_false_positives(spark, model):
    long_text = generate_text(random.Random(3), 200_000) + " " + "x" * 100_000
    *clean_scores, toxic_score = scores(
        spark,
        model,
        [None, "", "12 ?!", "\U0010ffff", long_text, f"{long_text} grawlix"],
    )
    assert (
        0 <= min(clean_scores)
        and max(clean_scores) < jobs.TOXICITY_THRESHOLD <= toxic_score <= 1
    )


def test_drop_toxic_preserves_clean_rows(spark, model):
    rows = [(1, "bako"), (1, "bako"), (None, None), (2, "you grawlix")]
    docs = create_documents_df(spark, rows).withColumn("score", lit("mine"))
    clean_df = toxicity.drop_toxic(docs, model, jobs.TOXICITY_THRESHOLD)
    assert docs.exceptAll(clean_df).select("doc_id").collect() == [(2,)]
    assert toxicity.drop_toxic(
        create_documents_df(spark, []), model, jobs.TOXICITY_THRESHOLD
    ).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(1, 0), (0, None), (None, 1)]])
def test_predicts_non_toxic_when_a_training_class_is_missing(spark, labels):
    texts = ["grawlix", None]
    docs = create_documents_df(spark, enumerate(texts))
    model = toxicity.train(
        toxicity.sample_training_data(docs, create_df(spark, LABELS_SCHEMA, labels))
    )
    assert max(scores(spark, model, texts)) < 0.01


def test_training_sample_respects_row_and_byte_limits(spark, sentences):
    docs = create_documents_df(
        spark, [(i, text) for i, (text, _) in enumerate(sentences)] * 2
    )
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(i, int(toxic)) for i, (_, toxic) in enumerate(sentences)] * 2,
    )
    row_limited_sample = to_dicts(
        toxicity.sample_training_data(docs, labels, max_rows=150)
    )
    assert Counter(row["toxic"] for row in row_limited_sample) == {
        True: 120,
        False: 150,
    }
    byte_limited_sample = to_dicts(
        toxicity.sample_training_data(docs, labels, max_bytes=1000)
    )
    assert 1500 < sum(len(row["text"].encode()) for row in byte_limited_sample) <= 2000


def test_holdout_labels_are_excluded_from_training(spark, sentences):
    docs = create_documents_df(
        spark, [(i, text) for i, (text, _) in enumerate(sentences)]
    )
    labels = [(i, int(toxic)) for i, (_, toxic) in enumerate(sentences) if held_out(i)]
    assert not len(
        jobs.train_toxicity_model(
            docs, create_df(spark, LABELS_SCHEMA, labels)
        ).words.weights
    )


def test_job_meets_minimum_f1_on_holdout_set(spark, medium_dir):
    result = {
        row["doc_id"]: row for row in to_dicts(jobs.toxicity_scores(spark, medium_dir))
    }
    assert len(result) == len(read_dicts(medium_dir, "documents"))
    assert all(row["held_out"] == held_out(doc_id) for doc_id, row in result.items())
    labels = [
        label for label in read_dicts(medium_dir, "labels") if held_out(label["doc_id"])
    ]
    confusion = Counter(
        (label["toxic"], result[label["doc_id"]]["predicted"]) for label in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.8
    )


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2
