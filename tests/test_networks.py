"""Tests comparing overlaps, frequent itemsets, PageRank and connected components with brute force."""

import re
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    utc_datetime,
    create_df,
    read_dicts,
    to_tuples,
    query_sales_lines,
)
from tillhouse import schemas
from tillhouse.models.recommendations import product_recommendations
from tillhouse.operators import overlap
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.pagerank import group_pagerank
from tillhouse.plans import reports
from tillhouse.sources.tables import Shop


@pytest.fixture(scope="module")
def groups() -> list[set]:
    """Return many small groups, large groups of equal and different sizes, and one with all items."""
    rng = Random(5)
    items = [-(2**63), *range(-70, 70, 3), 2**63 - 1]
    sizes = [1, 2, 2, 3, 4] * 12 + [9, 9, 9, 14, 20, 20, 30, len(items)]
    bundles = [
        set(rng.sample(items[n : n + 4], 3)) for n in range(0, 40, 4) for _ in range(16)
    ]
    return [set(rng.sample(items, size)) for size in sizes] + bundles


def create_memberships_df(spark, groups):
    rows = [(group_id, item) for group_id, group in enumerate(groups) for item in group]
    dirty_rows = [(None, 1), (0, None), *rows[:20]]
    return overlap.build_memberships(
        create_df(spark, "g BIGINT, i BIGINT", rows + dirty_rows), "g", "i"
    )


def count_pairs(groups) -> Counter:
    return Counter(pair for group in groups for pair in combinations(sorted(group), 2))


def exact_pagerank(groups) -> dict:
    pair_counts = count_pairs(groups)
    index = {
        item: n
        for n, item in enumerate({item for pair in pair_counts for item in pair})
    }
    weights = np.zeros((len(index), len(index)))
    for (a, b), count in pair_counts.items():
        weights[index[a], index[b]] = weights[index[b], index[a]] = count
    coefficients = np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            index, np.linalg.solve(coefficients, np.full(len(index), 0.15 / len(index)))
        )
    )


def read_baskets(data_dir) -> list[set]:
    baskets = defaultdict(set)
    for line in query_sales_lines(data_dir):
        baskets[line["cart_id"]].add(line["product_id"])
    return list(baskets.values())


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard"), [(1, 0), (5, 0), (1, Fraction(2, 5))]
)
def test_overlapping_pairs(spread_out, groups, min_shared, min_jaccard):
    item_counts = Counter(item for group in groups for item in group)
    expected = [
        (a, b, shared_count, item_counts[a], item_counts[b])
        for (a, b), shared_count in count_pairs(groups).items()
        if shared_count
        >= max(
            min_shared, min_jaccard * (item_counts[a] + item_counts[b] - shared_count)
        )
        and min(item_counts[a], item_counts[b]) >= 6
    ]
    memberships_df = create_memberships_df(spread_out, groups)
    actual_df = overlap.find_overlapping_pairs(
        memberships_df, min_shared, min_jaccard, min_groups=6, small_group=4
    )
    assert len(expected) > 20
    assert_same_rows(actual_df, expected)


def test_counts_co_occurring_items(spread_out, groups):
    partial_groups = [group for group in groups if len(group) <= 30]
    expected = Counter(item for pair in count_pairs(partial_groups) for item in pair)
    actual_df = overlap.count_co_occurring_items(
        create_memberships_df(spread_out, partial_groups), small_group=4
    )
    assert_same_rows(actual_df, expected.items())


def test_large_group_avoids_pair_enumeration(spark):
    """Use a group whose five billion pairs would take too long to enumerate in a test."""
    large_group_df = spark.range(100_000).selectExpr("-1L AS g", "id AS i")
    small_groups_df = spark.range(10).selectExpr("id DIV 2 AS g", "id % 2 AS i")
    memberships_df = overlap.build_memberships(
        large_group_df.unionByName(small_groups_df), "g", "i"
    )
    assert to_tuples(overlap.find_overlapping_pairs(memberships_df, min_shared=2)) == [
        (0, 1, 6, 6, 6)
    ]
    degree_counts_df = (
        overlap.count_co_occurring_items(memberships_df).groupBy("partners").count()
    )
    assert to_tuples(degree_counts_df) == [(99_999, 100_000)]


def test_overlapping_bulk_orders_with_sparse_ids_avoid_pair_enumeration(spark):
    """Use five carts of 20,000 products (two billion pairs), each offset by 5,000 from the previous."""
    lines_df = spark.range(100_000).selectExpr(
        "id DIV 20000 AS cart_id",
        "(id DIV 20000 * 5000 + id % 20000) * 1000 AS product_id",
        "1 AS quantity",
    )
    shop = Shop.of(
        cart_items=lines_df,
        carts=create_df(
            spark, schemas.CARTS, [(n, n, utc_datetime("2024-01-01")) for n in range(5)]
        ),
        products=create_df(
            spark, schemas.PRODUCTS, [(n * 1000,) for n in range(40_000)]
        ),
    )
    degrees_df = overlap.count_co_occurring_items(
        overlap.build_memberships(lines_df, "cart_id", "product_id")
    )
    expected = [
        (product_count - 1, 10_000)
        for product_count in (20_000, 25_000, 30_000, 35_000)
    ]
    assert_same_rows(degrees_df.groupBy("partners").count(), expected)
    assert product_recommendations(shop, date(2025, 1, 1)).count() == 5 * 10


def test_pagerank_converges_on_slow_mixing_graph(spark):
    chain = [set(pair) for pair in pairwise(range(6))]
    network = (
        chain + [{0, 1}] * 40 + [{10, 11}, {10, 12}, {13}, set(range(20, 29)), {20, 5}]
    )
    actual = dict(
        to_tuples(group_pagerank(create_memberships_df(spark, network), small_group=4))
    )
    assert actual == pytest.approx(exact_pagerank(network), rel=1e-3)
    assert sum(actual.values()) == pytest.approx(1, abs=1e-9)


def test_product_centrality(spark, data_dir):
    baskets = read_baskets(data_dir)
    actual = to_tuples(reports.product_centrality(spark, data_dir))
    degrees = Counter(item for pair in count_pairs(baskets) for item in pair)
    assert_same_rows([row[:2] for row in actual], degrees.items())
    assert {row[0]: row[2] for row in actual} == pytest.approx(
        exact_pagerank(baskets), rel=1e-3
    )


def test_frequent_product_sets(spark, data_dir):
    def mine_itemsets(itemset: tuple, matching_baskets: list[set]):
        if len(itemset) > 1:
            yield ",".join(map(str, itemset)), len(itemset), len(matching_baskets)
        for item, count in Counter(
            item for basket in matching_baskets for item in basket
        ).items():
            if count >= 20 and (not itemset or item > itemset[-1]):
                yield from mine_itemsets(
                    (*itemset, item),
                    [basket for basket in matching_baskets if item in basket],
                )

    expected = list(mine_itemsets((), read_baskets(data_dir)))
    assert max(size for _, size, _ in expected) > 3
    assert_same_rows(reports.frequent_product_sets(spark, data_dir), expected)


def test_frequent_itemsets_with_large_group_of_frequent_items(spread_out):
    large_group_df = spread_out.range(1500).selectExpr("-1L AS g", "id AS i")
    triples_df = spread_out.range(3000).selectExpr("id DIV 3 AS g", "id % 1500 AS i")
    actual_df = find_frequent_itemsets(
        large_group_df.unionByName(triples_df), "g", "i", min_count=1, one_in=400
    )
    assert_same_rows(
        actual_df.groupBy(F.size("items"), "support").count(),
        [(2, 3, 1500), (3, 3, 500)],
    )


def test_connected_components_of_long_chain_and_large_star(spread_out):
    chain_nodes = Random(1).sample(range(-150, 150), 300)
    star_edges = [(2**62, leaf) for leaf in range(1000, 1200)]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        *star_edges[:5],
        (5000, 5000),
        (None, 1),
    ]
    actual_df = connected_components(
        create_df(spread_out, "a BIGINT, b BIGINT", edges), "a", "b"
    )
    expected = [(node, -150) for node in range(-149, 150)]
    assert_same_rows(
        actual_df, expected + [(node, 1000) for node in [*range(1001, 1200), 2**62]]
    )


def test_customer_identity_clusters(spark, data_dir):
    clusters = []
    for account in read_dicts(data_dir, "customers"):
        email = (account["email"] or "").strip(" ").lower()
        phone = re.sub("[^0-9]", "", account["phone"] or "")
        match_keys = {account["id"]}
        match_keys |= {("email", email)} if email else set()
        match_keys |= {("phone", phone)} if phone.strip("0") else set()
        unmatched_clusters = [
            cluster for cluster in clusters if not cluster & match_keys
        ]
        clusters = [
            *unmatched_clusters,
            match_keys.union(
                *(cluster for cluster in clusters if cluster & match_keys)
            ),
        ]
    revenue_by_customer = Counter()
    for line in query_sales_lines(data_dir):
        revenue_by_customer[line["customer_id"]] += line["line_revenue"] or 0
    ids_per_cluster = [
        [key for key in cluster if isinstance(key, int)] for cluster in clusters
    ]
    expected = [
        (
            id,
            min(ids),
            len(ids),
            sum(revenue_by_customer[member_id] for member_id in ids),
        )
        for ids in ids_per_cluster
        for id in ids
    ]
    assert_same_rows(reports.customer_identity_clusters(spark, data_dir), expected)
