import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import create_documents_df, generate_text
from tests.support import assert_same_rows, to_dicts, read_dicts, to_tuples
from tillhouse.llm import jobs, mixing


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["hot"] * 6000 + ["b"] * 1500 + [None] * 1200 + ["Z"] * 40
    rows = [
        (i, generate_text(rng, rng.randrange(9)), "xx", source)
        for i, source in enumerate(sources)
    ]
    return create_documents_df(spark, rows)


def test_plan_caps_targets_at_three_epochs_and_redistributes_excess(spark):
    sizes = {"B": 900, "a": 10, "é": 70, "\U0001f600": 0, None: 20}
    rows = [
        (i, "w " * size, "xx", source) for i, (source, size) in enumerate(sizes.items())
    ]
    plan = mixing.plan_mix(create_documents_df(spark, rows), (1, 2, 3))
    assert_same_rows(
        plan.select("source", "target"),
        [("B", 700.0), ("a", 30.0), ("é", 210.0), ("\U0001f600", 0.0), (None, 60.0)],
    )


def test_threshold_samples_match_hash_order_and_are_nested_across_budgets(
    docs, spread_out
):
    budgets = (0.1, 0.5, 1.0)
    plan = mixing.plan_mix(docs, {"hot": 1, "b": 2, None: 1}, budgets)
    hashed_df = docs.withColumns(
        {"hash": mixing._sampling_hash(lit(0)), "size": mixing.word_count()}
    )
    previous_sizes = Counter()
    for budget in budgets:
        by_source = defaultdict(list)
        for row in to_dicts(
            mixing.count_copies(hashed_df, plan, budget).orderBy("hash")
        ):
            by_source[row["source"]].append(row)
            assert row["copies"] * row["size"] >= previous_sizes[row["doc_id"]]
            previous_sizes[row["doc_id"]] = row["copies"] * row["size"]
        assert not any(row["copies"] for row in by_source["Z"])
        for rows in by_source.values():
            running_totals = [0]
            for row in rows * 3:
                running_totals.append(running_totals[-1] + row["size"])
            sampled_size, target = (
                sum(row["copies"] * row["size"] for row in rows),
                rows[0]["target"],
            )
            assert abs(sampled_size - target) == pytest.approx(
                min(abs(t - target) for t in running_totals)
            )


def test_mix_upsamples_whole_rows_despite_conflicting_column_names(spark):
    rows = [
        (1, "a b", "xx", "small"),
        *[(None, "c d e\vf", None, None)] * 6,
        (2, None),
        (2, ""),
    ]
    docs = create_documents_df(spark, rows).withColumns(
        {c: lit(c) for c in ("copies", "row", "target")}
    )
    mixed_df = mixing.mix(docs, mixing.plan_mix(docs, (1,)))
    assert mixed_df.columns == docs.columns
    assert set(to_tuples(mixed_df)) <= set(to_tuples(docs))
    copies = Counter(row["doc_id"] for row in to_dicts(mixed_df))
    assert (copies[1], copies[None]) == (3, 6)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_mix_is_empty_for_corpus_without_words(spark, rows):
    docs = create_documents_df(spark, rows)
    assert mixing.mix(docs, mixing.plan_mix(docs, (1, 2))).isEmpty()


def test_job_meets_targets_without_python_udfs_or_sorts(spark, small_dir):
    result = jobs.source_mix(spark, small_dir)
    rows = to_dicts(result)
    physical_plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Sort", physical_plan)
    input_rows = read_dicts(small_dir, "documents")
    sizes = {row["doc_id"]: len(row["text"].encode().split()) for row in input_rows}
    assert {row["doc_id"]: row["size"] for row in rows} == sizes
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert (
            abs(sum(r["taken"] for r in source_rows) - target)
            <= max(r["size"] for r in source_rows) / 2
        )
        assert all(row["taken"] <= 3 * row["size"] for row in source_rows)
