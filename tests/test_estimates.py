"""Tests that approximate aggregates stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import assert_same_rows, read_dicts, to_tuples, query_sales_lines
from tillhouse.analytics import estimates
from tillhouse.plans import reports
from tillhouse.sources.tables import Shop

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["medium_dir", "awkward_dir"], indirect=True
)


@parametrize_datasets
def test_distinct_buyers(spark, data_dir):
    exact_buyers = defaultdict(set)
    for line in query_sales_lines(data_dir):
        if line["customer_id"] is not None and (day := line["sales_date"]):
            for period in (f"{day:%Y-%m}", f"{day:%Y}", "all"):
                exact_buyers[line["category"], period].add(line["customer_id"])
    actual = to_tuples(reports.approx_distinct_buyers(spark, data_dir))
    assert_same_rows([row[:2] for row in actual], exact_buyers)
    for category, period, buyer_count in actual:
        assert buyer_count == pytest.approx(
            len(exact_buyers[category, period]), rel=0.05, abs=2
        )


def test_high_cardinality_buyer_estimates_are_independent_of_row_order(
    spark, awkward_dir
):
    def estimate_buyer_counts(ids_df):
        carts_df = ids_df.selectExpr(
            "id", "id AS customer_id", "now() cart_date", "now() inserted_at"
        )
        items_df = ids_df.selectExpr(
            "id AS cart_id", "1L AS product_id", "1 AS quantity"
        )
        shop = Shop.of(products=products_df, carts=carts_df, cart_items=items_df)
        sketches_df = estimates.buyer_sketches(shop)
        return {row[2] for row in to_tuples(estimates.distinct_buyers(sketches_df))}

    products_df = Shop.in_folder(spark, awkward_dir).products
    range_args = [(0, 50_000, 1, 1), (49_999, -1, -1, 1), (0, 50_000, 1, 7)]
    (buyer_count,) = set().union(
        *(estimate_buyer_counts(spark.range(*args)) for args in range_args)
    )
    assert buyer_count == pytest.approx(50_000, rel=0.05)


@parametrize_datasets
def test_order_value_quantiles(spark, data_dir):
    city_by_customer = {
        customer["id"]: customer["city"]
        for customer in read_dicts(data_dir, "customers")
    }
    order_values = defaultdict(Counter)
    for line in query_sales_lines(data_dir):
        if line["line_revenue"] is not None:
            order_values[city_by_customer.get(line["customer_id"])][
                line["cart_id"]
            ] += line["line_revenue"]
    actual = to_tuples(reports.approx_order_value_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in actual],
        [(city, len(orders)) for city, orders in order_values.items()],
    )
    for city, count, *quantiles in actual:
        values = sorted(order_values[city].values())
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            rank_tolerance = 0.01 * count + 1
            assert value in values
            assert (
                bisect_left(values, value) + 1 <= probability * count + rank_tolerance
            )
            assert bisect_right(values, value) >= probability * count - rank_tolerance


@parametrize_datasets
def test_bestsellers(spark, data_dir):
    line_counts = Counter(
        item["product_id"] for item in read_dicts(data_dir, "cart_items")
    )
    del line_counts[None]
    actual = to_tuples(reports.approx_bestsellers(spark, data_dir))
    heavy_hitters = {
        id for id, count in line_counts.items() if count >= 0.005 * line_counts.total()
    }
    assert heavy_hitters <= {row[0] for row in actual}
    for product_id, estimate, total in actual:
        assert total == line_counts.total()
        assert line_counts[product_id] >= 0.004 * total
        assert abs(estimate - line_counts[product_id]) <= 0.001 * total


@parametrize_datasets
def test_sampled_monthly_revenue(spark, data_dir):
    order_values = defaultdict(Counter)
    for line in query_sales_lines(data_dir):
        if line["sales_month"]:
            order_values[line["sales_month"]][line["cart_id"]] += (
                line["line_revenue"] or 0
            )
    actual = to_tuples(reports.sampled_monthly_revenue(spark, data_dir))
    metrics_by_month = {month: metrics for month, *metrics in actual}
    for month, values in order_values.items():
        sample_size, estimate = metrics_by_month.get(month, (0, 0))
        assert abs(sample_size - len(values) / 10) <= 2 * math.sqrt(len(values))
        assert abs(estimate - values.total()) <= 18 * math.hypot(*values.values())

    shop = Shop.in_folder(spark, data_dir)
    repartitioned_shop = Shop(lambda name: shop.read(name).repartition(5))
    assert_same_rows(estimates.sampled_monthly_revenue(repartitioned_shop), actual)
