"""Tests for running totals, lag and top-N per group across partition boundaries."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql.functions import desc

from tests.support import assert_same_rows, create_df
from tillhouse.operators.ordered import with_running_totals, top_n_per_group, with_lag

SCHEMA = "kind STRING, position INT, amount INT"


@pytest.fixture(params=[0, 3, 500])
def groups(request):
    """Return each group's rows in position order. The null group spans many partitions; others share one."""
    rng = Random(request.param)
    group_keys = [None] * 12 + ["a"] * 4 + list("bcdefg")
    rows = [
        (rng.choice(group_keys), n, rng.randint(-5, 9)) for n in range(request.param)
    ]
    rows.sort(key=lambda row: str(row[0]))
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


def create_shuffled_df(spark, groups):
    return create_df(
        spark, SCHEMA, [row for group in groups for row in group]
    ).repartition(3)


def test_running_totals(spread_out, groups):
    expected = [
        (*row, running_total, sum(amount for _, _, amount in group))
        for group in groups
        for row, running_total in zip(
            group[::-1], accumulate(amount for _, _, amount in group[::-1])
        )
    ]
    df = create_shuffled_df(spread_out, groups)
    assert_same_rows(
        with_running_totals(df, ["kind"], [desc("position")], sum="amount"), expected
    )


def test_with_lag(spread_out, groups):
    expected = [
        (*row, previous_amount)
        for group in groups
        for row, previous_amount in zip(
            group, [None, *(amount for _, _, amount in group)]
        )
    ]
    df = create_shuffled_df(spread_out, groups)
    assert_same_rows(with_lag(df, ["kind"], ["position"], before="amount"), expected)


def test_top_n_per_group(spread_out, groups):
    expected = [
        (*row, rank) for group in groups for rank, row in enumerate(group[:2], start=1)
    ]
    df = create_shuffled_df(spread_out, groups)
    assert_same_rows(top_n_per_group(df, ["kind"], ["position"], 2), expected)
