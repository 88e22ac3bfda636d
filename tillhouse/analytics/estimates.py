"""Approximate aggregations using bounded-size sketches and sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    percentile_approx,
)

from tillhouse.analytics import sales
from tillhouse.functions.dates import utc_month
from tillhouse.functions.numbers import money_or_zero
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Shop

# 2**14 buckets take at most 16 KB per sketch and have a standard error of 0.8%.
_LOG2_BUCKETS = 14
# The rank error of a quantile is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The quantile sketch stores doubles, which can lose cent precision at or above this amount.
# In that case, the nearest actual order value is looked up instead.
_MAX_EXACT_DOUBLE_AMOUNT = 10**13
# This many counters bounds the error in a product's count to 0.04% of all cart lines.
_MAX_TRACKED_PRODUCTS = 10_000


def buyer_sketches(shop: Shop) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of buyers per category and month, intended to be persisted."""
    return (
        sales.sales_lines(shop)
        .filter(sales.HAS_DATE_AND_CUSTOMER)
        .groupBy("category", utc_month("cart_date").alias("sales_month"))
        .agg(hll_sketch_agg("customer_id", _LOG2_BUCKETS).alias("sketch"))
    )


def distinct_buyers(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers per category by month, year and all time."""
    periods_expr = (
        "date_format(sales_month, 'yyyy-MM'), date_format(sales_month, 'yyyy'), 'all'"
    )
    return (
        sketches_df.selectExpr(
            "category", f"explode(array({periods_expr})) AS period", "sketch"
        )
        .groupBy("category", "period")
        .agg(hll_union_agg("sketch").alias("sketch"))
        # Union each sketch with itself: an unmerged sketch's estimate depends on input row order.
        .selectExpr(
            "category",
            "period",
            "hll_sketch_estimate(hll_union(sketch, sketch)) buyers",
        )
    )


def order_value_quantiles(shop: Shop) -> DataFrame:
    """Estimate p50, p90 and p99 order values per city. Each is the value of an actual order."""
    orders_df = sales.join_customers(
        sales.orders(shop).filter("revenue IS NOT NULL"), shop, "city"
    )
    quantiles_expr = percentile_approx(
        "revenue", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles_df = orders_df.groupBy("city").agg(
        count("*").alias("orders"), quantiles_expr.alias("at")
    )
    quantiles_df = materialize(quantiles_df, "quantiles")
    if quantiles_df.filter(
        f"exists(at, value -> abs(value) >= {_MAX_EXACT_DOUBLE_AMOUNT})"
    ).isEmpty():
        quantile_cols = (f"at[{i}] AS {name}" for i, name in enumerate(_QUANTILES))
        return quantiles_df.selectExpr("city", "orders", *quantile_cols)
    nearest_value_exprs = (
        f"min_by(revenue, abs(revenue - at[{i}])) AS {name}"
        for i, name in enumerate(_QUANTILES)
    )
    order_values_df = orders_df.selectExpr("city AS ordered_in", "revenue")
    grouped_by_city = quantiles_df.join(
        order_values_df, expr("city <=> ordered_in")
    ).groupBy("city", "orders")
    return grouped_by_city.agg(*map(expr, nearest_value_exprs))


def bestsellers(shop: Shop, min_share: float = 0.005) -> DataFrame:
    """Find products with at least ``min_share`` of all cart lines in a single pass.

    The threshold is set 10% below ``min_share`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    top_k_expr = (
        f"approx_top_k(product_id, {int(2 / threshold)}, {_MAX_TRACKED_PRODUCTS})"
    )
    return (
        shop.cart_items.filter("product_id IS NOT NULL")
        .selectExpr(f"{top_k_expr} AS top", "count(*) AS total_lines")
        .selectExpr("inline(top) AS (product_id, line_estimate)", "total_lines")
        .filter(f"line_estimate >= {threshold} * total_lines")
    )


def sampled_monthly_revenue(shop: Shop, sampling_factor: int = 10) -> DataFrame:
    """Estimate monthly revenue from a sample of one in ``sampling_factor`` whole carts.

    Sampling on a hash of the cart ID is deterministic across runs and lets both carts and cart
    lines be filtered before any join.
    """
    sampled_shop = Shop.of(
        products=shop.products,
        carts=shop.carts.filter(
            f"pmod(xxhash64(id), {sampling_factor}) = 0 AND {sales.HAS_DATE}"
        ),
        cart_items=shop.cart_items.filter(
            f"pmod(xxhash64(cart_id), {sampling_factor}) = 0"
        ),
    )
    return (
        sales.orders(sampled_shop)
        .groupBy(utc_month("cart_date").alias("sales_month"))
        .agg(
            count("*").alias("sampled_orders"),
            money_or_zero(F.sum("revenue") * sampling_factor).alias("revenue_estimate"),
        )
    )
