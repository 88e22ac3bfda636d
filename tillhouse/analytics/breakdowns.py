"""Multidimensional sales aggregations: the dashboard cube and the geographic grid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from tillhouse.analytics import sales
from tillhouse.functions.dates import utc_month
from tillhouse.functions.numbers import money_sum
from tillhouse.sources.tables import Shop


def sales_cube(shop: Shop) -> DataFrame:
    """Build a sales cube over month, category and city, with exact order and buyer counts.

    A cart has one month and one customer, and a customer has one city. The first occurrence of
    each cart and buyer within a subtotal is flagged at the finest grain. Distinct counts then
    become sums of flags, so rows can be aggregated before they are expanded into grouping sets.
    """
    sum_exprs = (
        F.sum("units_sold").alias("units_sold"),
        money_sum("revenue").alias("revenue"),
    )
    per_cart_df = (
        sales.sales_lines(shop)
        .selectExpr("*", "quantity AS units_sold", "price * quantity AS revenue")
        .groupBy(
            "cart_id",
            "customer_id",
            utc_month("cart_date").alias("sales_month"),
            "category",
        )
        .agg(*sum_exprs)
        .withColumn(
            "opens_cart",
            _is_first_in_group("cart_id, customer_id, sales_month", "category"),
        )
    )
    per_customer_df = (
        per_cart_df.groupBy("customer_id", "sales_month", "category")
        .agg(
            count("*").alias("orders"),
            count_if("opens_cart").alias("carts"),
            *sum_exprs,
        )
        .withColumn(
            "of_all", _is_first_in_group("customer_id", "sales_month, category")
        )
        .withColumn(
            "of_month", _is_first_in_group("customer_id, sales_month", "category")
        )
        .withColumn(
            "of_category", _is_first_in_group("customer_id, category", "sales_month")
        )
        .withColumn("of_cell", lit(True))
    )
    buyer_count_exprs = (
        expr(f"count_if({buyer_flag} AND customer_id IS NOT NULL) AS {buyer_flag}")
        for buyer_flag in ("of_all", "of_month", "of_category", "of_cell")
    )
    cells_df = (
        sales.join_customers(per_customer_df, shop, "city")
        .groupBy("sales_month", "category", "city")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("carts").alias("carts"),
            *buyer_count_exprs,
            *sum_exprs,
        )
    )
    dimensions = {
        "by_month": "sales_month",
        "by_category": "category",
        "by_city": "city",
    }
    for flag_col, dimension_col in dimensions.items():
        cells_df = _with_subtotal(cells_df, flag_col, dimension_col)
    buyers_expr = "IF(by_category, IF(by_month, of_cell, of_category), IF(by_month, of_month, of_all))"
    return cells_df.groupBy(*dimensions, *dimensions.values()).agg(
        expr("sum(IF(by_category, orders, carts)) AS orders"),
        expr(f"sum({buyers_expr}) AS buyers"),
        *sum_exprs,
    )


def _is_first_in_group(partition_by: str, order_by: str) -> Column:
    return expr(
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"
    )


def _with_subtotal(df: DataFrame, flag_col: str, dimension_col: str) -> DataFrame:
    """Expand each row to a detail row (flag true) and a subtotal row (false, null dimension)."""
    expanded_df = df.selectExpr("*", f"explode(array(true, false)) AS {flag_col}")
    return expanded_df.withColumn(
        dimension_col, expr(f"IF({flag_col}, {dimension_col}, NULL)")
    )


def sales_map_grid(shop: Shop) -> DataFrame:
    """Aggregate sales by customer location on a half-degree grid.

    Sales with missing or invalid coordinates are grouped into a single row.
    """
    has_valid_coords = "lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180"
    grid_cols = (
        expr(
            f"CAST(IF({has_valid_coords}, floor(2 * {axis}) / 2, NULL) AS DECIMAL(4,1)) AS cell_{axis}"
        )
        for axis in ("lat", "lng")
    )
    return (
        sales.get_enriched_customer_totals(shop, "lat", "lng")
        .groupBy(*grid_cols)
        .agg(
            count("customer_id").alias("buyers"),
            F.sum("orders").alias("orders"),
            money_sum("total_revenue").alias("revenue"),
        )
    )
