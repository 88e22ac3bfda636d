"""The sales fact table and its three marts.

A sales line is a cart_items row with a matching cart and product. It is valued at the product's
current price. An order is a cart with at least one sales line.

Joins have no broadcast hints because every table grows with the shop. Spark broadcasts a side
only when its measured size is small, and otherwise splits skewed partitions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id, zeroifnull

from tillhouse.functions.dates import utc_day
from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, money_sum
from tillhouse.operators.pruning import prune_by_key_ranges
from tillhouse.operators.skew import (
    as_lookup,
    colocate_by_key,
    get_required_task_count,
    aggregate_by_key,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Shop

HAS_DATE = "cart_date IS NOT NULL"
# Selects the lines and orders that can be included in a customer's purchase history.
HAS_DATE_AND_CUSTOMER = "cart_date IS NOT NULL AND customer_id IS NOT NULL"
# Recomputing this column after a shuffle is cheaper than shuffling it.
LINE_REVENUE = "price * quantity AS line_revenue"


def join_products(df: DataFrame, shop: Shop) -> DataFrame:
    """Add ``product_name``, ``category`` and ``price``; rows of unknown products are dropped."""
    products = shop.products.selectExpr(
        "id AS product_id", "title AS product_name", "category", "price"
    )
    return df.join(products, "product_id")


def join_carts(df: DataFrame, shop: Shop) -> DataFrame:
    """Add ``cart_date``, ``customer_id`` and ``cart_inserted_at``; orphan rows are dropped."""
    carts = shop.carts.selectExpr(
        "id AS cart_id", "cart_date", "customer_id", "inserted_at AS cart_inserted_at"
    )
    return df.join(carts, "cart_id")


def join_customers(df: DataFrame, shop: Shop, *columns: str) -> DataFrame:
    """Add the given customer columns, which are null if the customer is missing or unknown."""
    customers = shop.customers.selectExpr("id AS customer_id", *columns)
    return df.join(customers, "customer_id", "left")


def filter_carts(shop: Shop, condition: Column) -> Shop:
    """Restrict the shop to carts matching ``condition``, so that only their lines are priced.

    The matching carts are materialized eagerly, and their id ranges prune the cart_items scan.
    """
    carts = materialize(shop.carts.filter(condition), "carts")
    ids = carts.selectExpr("id AS cart_id")
    items = prune_by_key_ranges(shop.cart_items, ids, "cart_id").join(
        ids, "cart_id", "semi"
    )
    return Shop.of(
        products=shop.products, customers=shop.customers, carts=carts, cart_items=items
    )


def prune_empty_carts(shop: Shop) -> Shop:
    """Drop empty carts to speed up multiple reports over the same sales.

    Carts accumulate while each load replaces the lines. If the row counts show that most carts are
    empty, the non-empty ones are materialized. Otherwise the shop is returned unchanged.
    """
    if shop.counts["carts"] <= 2 * shop.counts["lines"]:
        return shop
    items = shop.cart_items
    # as_lookup lets Spark measure the ids and use a hash join, which avoids sorting the carts.
    non_empty_ids = as_lookup(items.selectExpr("cart_id AS id").distinct())
    carts = materialize(shop.carts.join(non_empty_ids, "id", "semi"), "carts")
    pruned_shop = Shop.of(
        products=shop.products, customers=shop.customers, carts=carts, cart_items=items
    )
    # Reuse the original size so that reports keep the same parallelism without recounting.
    pruned_shop.size = shop.size
    return pruned_shop


def join_carts_to_lines(shop: Shop) -> DataFrame:
    """Join carts to cart_items, keeping each empty cart as one row with null line columns.

    Equivalent to a left join, but Spark cannot split skewed partitions on a left join's right side.
    """
    carts = shop.carts.withColumnRenamed("id", "cart_id")
    lines = shop.cart_items.drop("inserted_at").withColumnRenamed(
        "updated_at", "line_updated_at"
    )
    empty_carts = carts.join(
        as_lookup(lines.select("cart_id").distinct()), "cart_id", "left_anti"
    )
    return carts.join(lines, "cart_id").unionByName(
        empty_carts, allowMissingColumns=True
    )


def get_priced_items(shop: Shop, carts: DataFrame | None = None) -> DataFrame:
    """Return the cart_items rows of known products, with their ``line_revenue``.

    If ``carts`` is given, it is joined on ``cart_id`` before the join to products.
    """
    items = shop.cart_items.select("cart_id", "product_id", "quantity")
    if carts is not None:
        items = items.join(carts, "cart_id")
    return join_products(items, shop).selectExpr("*", LINE_REVENUE)


def sales_lines(shop: Shop) -> DataFrame:
    """Return the sales lines with product and cart columns, without joining customers."""
    return join_carts(get_priced_items(shop), shop)


def get_sold_items(shop: Shop) -> DataFrame:
    """Return the ``cart_id`` and ``product_id`` of each sales line.

    Only distinct keys are looked up. Unmatched keys are materialized and removed with an anti
    join, so the lines need no shuffle as long as there are few such keys.
    """
    items = shop.cart_items.select("cart_id", "product_id").dropna()
    sold_items = items
    for key, table in (("product_id", shop.products), ("cart_id", shop.carts)):
        # Use a left join: Spark would push an anti join below the distinct and shuffle every line.
        joined_keys = (
            items.select(key).distinct().join(table, expr(f"id = {key}"), "left")
        )
        unmatched_keys = joined_keys.filter("id IS NULL").select(key)
        sold_items = sold_items.join(
            materialize(unmatched_keys, "unknown"), key, "anti"
        )
    return sold_items


def group_items_by_cart(shop: Shop) -> GroupedData:
    """Group the priced items by cart, colocating them by ``cart_id`` after the product join."""
    items = colocate_by_key(get_priced_items(shop).drop("line_revenue"), "cart_id")
    return items.selectExpr("*", LINE_REVENUE).groupBy("cart_id")


def estimate_sales_tasks(shop: Shop) -> int | None:
    """Estimate the task count for a stage over all sales, or None if Spark's default suffices."""
    return get_required_task_count(shop.carts.sparkSession, shop.size)


def aggregate_by_cart(
    shop: Shop, *agg_exprs: Column, merge: Callable[[str], Column] = F.sum
) -> DataFrame:
    """Compute ``agg_exprs`` over each order's lines and add the cart columns.

    Lines and carts are counted eagerly to choose the task count. For a large shop, lines are
    pre-aggregated per input split so that no single task processes all of a huge cart. ``merge``
    combines the partial aggregates.
    """
    num_tasks = estimate_sales_tasks(shop)
    if not num_tasks:
        return join_carts(group_items_by_cart(shop).agg(*agg_exprs), shop)
    split_id = spark_partition_id().alias("split")
    partials = (
        join_products(
            shop.cart_items.select("cart_id", "product_id", "quantity", split_id), shop
        )
        .repartition(num_tasks, "cart_id", "split")
        .selectExpr("*", LINE_REVENUE)
        .groupBy("cart_id", "split")
        .agg(*agg_exprs)
    )
    merge_exprs = (
        merge(field.name).cast(field.dataType).alias(field.name)
        for field in partials.schema[2:]
    )
    cart_totals = (
        partials.repartition(num_tasks, "cart_id").groupBy("cart_id").agg(*merge_exprs)
    )
    # Without the hint, Spark would build the hash table from the carts, which are wider than the
    # totals and include empty carts.
    return join_carts(cart_totals.hint("shuffle_hash"), shop)


def orders(shop: Shop) -> DataFrame:
    """Return one row per order, with its ``units_sold`` and ``revenue``.

    Lines are aggregated before the join to carts, so reports can count these rows instead of
    counting distinct carts.
    """
    return aggregate_by_cart(
        shop,
        F.sum("quantity").alias("units_sold"),
        money_sum("line_revenue").alias("revenue"),
    )


def fact_sales_line(shop: Shop, carts_first: bool = False) -> DataFrame:
    """Return every sales line with its cart, customer and product. ``line_id`` is not unique.

    Carts are joined last by default, which colocates each cart's lines. With ``carts_first``, the
    plan starts with the same shuffle as ``aggregate_by_product``, so a query that uses both scans
    the lines once.
    """
    carts = shop.carts.selectExpr("id AS cart_id", "cart_date", "customer_id")
    carts = join_customers(carts, shop, "username", "city")
    if carts_first:
        lines = get_priced_items(shop, carts)
    else:
        lines = get_priced_items(shop).drop("line_revenue").join(carts, "cart_id")
    return lines.selectExpr(
        "concat(cart_id, '-', product_id) AS line_id",
        "cart_id",
        "cart_date",
        "customer_id",
        "username",
        "city",
        "product_id",
        "product_name",
        "category",
        "price",
        "quantity",
        LINE_REVENUE,
    )


def mart_sales_daily(shop: Shop) -> DataFrame:
    """Aggregate orders, units and revenue by UTC day. Undated orders are grouped into one row."""
    return (
        orders(shop)
        .groupBy(utc_day("cart_date").alias("sales_date"))
        .agg(
            count("*").alias("orders"),
            F.sum("units_sold").alias("units_sold"),
            money_sum("revenue").alias("revenue"),
        )
    )


def aggregate_by_product(shop: Shop, *cart_group_cols: Column) -> DataFrame:
    """Aggregate ``units_sold`` and ``revenue`` by product and optional cart-level expressions.

    A product has one price, so units are summed before the join to products. This avoids
    shuffling the lines by product, their most skewed key.
    """
    grouped_items = join_carts(shop.cart_items, shop).groupBy(
        "product_id", *cart_group_cols
    )
    units = grouped_items.agg(F.sum("quantity").alias("units_sold"))
    revenue = f"CAST(price * units_sold AS {MONEY_TOTAL_TYPE}) AS revenue"
    return join_products(units, shop).selectExpr("*", revenue)


def mart_sales_by_category(shop: Shop) -> DataFrame:
    """Aggregate units and revenue by category, without normalizing category names."""
    return (
        aggregate_by_product(shop)
        .groupBy("category")
        .agg(
            F.sum("units_sold").alias("units_sold"),
            money_sum("revenue").alias("revenue"),
        )
    )


def aggregate_by_customer(shop: Shop) -> DataFrame:
    """Aggregate ``orders`` and ``total_revenue`` by customer id. Null ids form one group."""
    return aggregate_by_key(
        orders(shop).selectExpr(
            "customer_id", "1 AS orders", "revenue AS total_revenue"
        ),
        ["customer_id"],
        zeroifnull(F.sum("orders")).alias("orders"),
        money_sum("total_revenue").alias("total_revenue"),
        tasks=estimate_sales_tasks(shop),
    )


def get_enriched_customer_totals(shop: Shop, *columns: str) -> DataFrame:
    """Add customer columns to ``aggregate_by_customer``, null for missing or unknown customers.

    For a large shop, the totals are the build side of the hash join, so customers without orders
    take no memory.
    """
    totals = aggregate_by_customer(shop)
    if estimate_sales_tasks(shop):
        totals = totals.hint("shuffle_hash")
    return join_customers(totals, shop, *columns)


def mart_top_customers(shop: Shop) -> DataFrame:
    """Return orders and revenue for each customer with a sale; sorting is left to the dashboard."""
    return get_enriched_customer_totals(shop, "username").select(
        "customer_id", "username", "orders", "total_revenue"
    )
