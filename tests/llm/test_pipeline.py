"""Per-stage and end-to-end tests for the corpus pipeline. All texts and insults are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import create_documents_df, generate_text
from tests.support import assert_same_rows, to_dicts, create_df

STAGES = dict(corpus_pipeline.STAGES)
SHARED_PREFIX = generate_text(random.Random(0), 80)
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "doc",
    "place",
    "removed",
    "kept_text",
    "copies",
    "target",
    "ids",
)


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Return texts by ID: 0-99 are clean, 100-139 are toxic, and 200+ contain duplicate content."""
    rng = random.Random(1)
    texts = {doc_id: generate_text(rng, 120) for doc_id in range(100)}
    texts |= {
        n: f"{generate_text(rng, 60)} grawlix {generate_text(rng, 60)} quogwump"
        for n in range(100, 140)
    }
    passage = " ".join(rng.choices("abcdefgh", k=51))
    texts |= {200: texts[0], 201: f"{texts[1]} postscript"}
    return texts | {
        202: f"six {passage} two",
        203: f"{SHARED_PREFIX} {passage}",
        204: f"{passage} " * 2,
    }


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    rows = [(doc_id, text, "xx", "web", len(text)) for doc_id, text in texts.items()]
    create_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels = [(doc_id, doc_id // 100) for doc_id in range(140)]
    create_df(spark, "doc_id BIGINT, toxic INT", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_tokenized_output_reflects_all_stages(spark, texts, folder):
    tokens = corpus_pipeline.jobs.vocabulary().tokens
    result = to_dicts(corpus_pipeline.run(spark, folder))
    decoded = [
        (row["doc_id"], b"".join(tokens[i] for i in row["ids"]).decode())
        for row in result
    ]
    expected = [(doc_id, texts[doc_id]) for doc_id in range(100)]
    assert_same_rows(
        decoded, [*expected, (202, "six  two"), (203, f"{SHARED_PREFIX} ")]
    )
    assert all(row["decodes_to_text"] for row in result)


def test_mixing_downsamples_and_upsamples_sources(spark, folder):
    rows = [
        (doc_id, "two words", None, ["a", "b", None][doc_id % 3])
        for doc_id in range(60)
    ]
    mixed_df = corpus_pipeline.mix_sources(
        spark, create_documents_df(spark, rows), folder
    )
    assert_same_rows(
        mixed_df.groupBy("source").count(), [("a", 10), ("b", 20), (None, 30)]
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("toxicity", [1, 2, 3, 3, 4, None]),
        ("near_duplicates", [1, 3, 4, None]),
        ("repeated_passages", [1, 2, 3, 3, 4, None]),
        ("source_mix", [1, 2, 3, 3, 4, None]),
        ("tokens", [1, 2, 3, 3, 4, None]),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, kept):
    long_text = generate_text(random.Random(2), 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "ba ko"),
        (3, "ba ko"),
        (4, long_text),
        (None, "mi tu"),
    ]
    docs = create_documents_df(spark, rows).withColumns(
        {column: lit(column) for column in CONFLICTING_COLUMNS}
    )
    result = STAGES[name](spark, docs, folder)
    assert_same_rows(result.select("doc_id"), zip(kept))
    if name != "tokens":
        assert result.dtypes == docs.dtypes
        assert result.exceptAll(docs).isEmpty()
    assert STAGES[name](spark, create_documents_df(spark, []), folder).isEmpty()
