"""Sales performance reports for the product catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from tillhouse.analytics import sales
from tillhouse.functions.dates import utc_day, utc_month
from tillhouse.functions.numbers import money_sum, ratio
from tillhouse.operators.ordered import with_running_totals, top_n_per_group
from tillhouse.sources.tables import Shop


def top_products_per_category(shop: Shop, limit: int = 10) -> DataFrame:
    """Return the top products by revenue per month and category, breaking ties by lowest ID."""
    monthly_sales_df = sales.aggregate_by_product(
        shop, utc_month("cart_date").alias("sales_month")
    ).filter("sales_month IS NOT NULL AND revenue IS NOT NULL")
    group_cols = ["sales_month", "category"]
    return top_n_per_group(
        monthly_sales_df, group_cols, [desc("revenue"), "product_id"], limit
    ).select(
        *group_cols, "place", "product_id", "product_name", "units_sold", "revenue"
    )


def rating_band_sales(shop: Shop) -> DataFrame:
    """Aggregate products, votes and sales by category and star rating, including unsold ones."""
    product_sales_df = sales.aggregate_by_product(shop).select(
        "product_id", "units_sold", "revenue"
    )
    stars_expr = "CAST(IF(rating_rate BETWEEN 0 AND 5, floor(rating_rate), NULL) AS INT) AS stars"
    return (
        shop.products.join(product_sales_df, expr("id = product_id"), "left")
        .groupBy("category", expr(stars_expr))
        .agg(
            count("*").alias("product_count"),
            expr("count_if(product_id IS NULL) AS unsold_products"),
            F.sum("rating_count").alias("votes"),
            F.sum("units_sold").alias("units_sold"),
            money_sum("revenue").alias("revenue"),
        )
    )


def product_abc_classes(
    shop: Shop, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    revenue_df = (
        sales.aggregate_by_product(shop)
        .filter("revenue > 0")
        .select("product_id", "revenue")
    )
    ranked_df = with_running_totals(
        revenue_df, [], [desc("revenue"), "product_id"], products="1", revenue="revenue"
    )
    prior_revenue_expr = "100 * (running_revenue - revenue)"
    abc_class_expr = f"""CASE WHEN {prior_revenue_expr} < {a_percent} * total_revenue THEN 'A'
                         WHEN {prior_revenue_expr} < {b_percent} * total_revenue THEN 'B' ELSE 'C' END"""
    return ranked_df.select(
        "product_id",
        col("running_products").alias("place"),
        "revenue",
        ratio("running_revenue", "total_revenue").alias("cumulative_share"),
        expr(abc_class_expr).alias("abc_class"),
    )


def repurchase_intervals(shop: Shop) -> DataFrame:
    """Compute repeat buyer counts and days between purchases for each product.

    Purchases are deduplicated by day and gaps are aggregated into a histogram first. This bounds
    each window partition by the number of calendar days, even for skewed keys such as the guest
    account or a best seller.
    """
    purchases_df = (
        sales.sales_lines(shop)
        .filter(f"{sales.HAS_DATE_AND_CUSTOMER} AND quantity > 0")
        .select("customer_id", "product_id", utc_day("cart_date").alias("day"))
        .distinct()
    )
    purchase_window = "OVER (PARTITION BY customer_id, product_id ORDER BY day)"
    histogram_df = (
        purchases_df.selectExpr(
            "product_id",
            f"datediff(day, lag(day) {purchase_window}) AS gap",
            f"row_number() {purchase_window} nth",
        )
        .groupBy("product_id", "gap")
        .agg(
            expr("count_if(nth = 1) AS firsts"),
            expr("count_if(nth = 2) AS seconds"),
            count("gap").alias("gaps"),
        )
    )
    reaches_median = """2 * sum(gaps) OVER (PARTITION BY product_id ORDER BY gap)
                   >= sum(gaps) OVER (PARTITION BY product_id)"""
    return (
        histogram_df.withColumn("past_half", expr(reaches_median))
        .groupBy("product_id")
        .agg(
            F.sum("firsts").alias("buyers"),
            F.sum("seconds").alias("repeat_buyers"),
            F.sum("gaps").alias("gap_count"),
            ratio("sum(gap * gaps)", "sum(gaps)").alias("mean_gap_days"),
            expr("min(gap) FILTER (WHERE past_half) AS median_gap_days"),
        )
    )
