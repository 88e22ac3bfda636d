"""Tests for pruning rows by key range."""

import pytest

from tests.support import assert_same_rows, create_df
from tillhouse.operators.pruning import MAX_RANGES, prune_by_key_ranges

LOWEST, HIGHEST = -(2**63), 2**63 - 1


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [None],
        [5],
        [5, 5, None, -3],
        [LOWEST],
        [LOWEST, HIGHEST],
        [LOWEST, -1, HIGHEST],
    ],
)
def test_pruning_does_not_drop_or_duplicate_matching_rows(spark, keys):
    ids = [LOWEST, -3, -3, -1, 0, 5, 5, 6, None, HIGHEST]
    df, keys_df = (create_df(spark, "id BIGINT", zip(values)) for values in (ids, keys))
    actual_df = prune_by_key_ranges(df, keys_df, "id").join(keys_df, "id", "left_semi")
    assert_same_rows(
        actual_df, [(key,) for key in ids if key is not None and key in keys]
    )


def test_pruning_stays_selective_with_outlier_key(spark):
    df = spark.range(10 * MAX_RANGES)
    keys_df = spark.range(9 * MAX_RANGES, 10 * MAX_RANGES).union(spark.range(1))
    assert (
        keys_df.count()
        <= prune_by_key_ranges(df, keys_df, "id").count()
        < keys_df.count() + 20
    )
