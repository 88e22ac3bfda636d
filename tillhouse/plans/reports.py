"""Dashboard reports on sales, customers and products."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    breakdowns,
    catalogue,
    customers,
    estimates,
    trends,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Shop


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales with weekly, year-to-date and prior-year revenue."""
    return trends.daily_sales_trend(Shop.in_folder(spark, data_dir))


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose order count is more than twice or less than half the weekday baseline."""
    return trends.daily_sales_anomalies(Shop.in_folder(spark, data_dir))


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, revenue share and growth per category."""
    return trends.category_monthly_growth(Shop.in_folder(spark, data_dir))


def order_value_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of order values per month."""
    return trends.order_value_monthly(Shop.in_folder(spark, data_dir))


def late_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each day's sales that was loaded more than a day late."""
    return trends.late_carts(Shop.in_folder(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, category and city, with all subtotals."""
    return breakdowns.sales_cube(Shop.in_folder(spark, data_dir))


def sales_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyers, orders and revenue by geographic grid cell."""
    return breakdowns.sales_map_grid(Shop.in_folder(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per category and month."""
    return catalogue.top_products_per_category(Shop.in_folder(spark, data_dir))


def rating_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product sales by category and star rating band."""
    return catalogue.rating_band_sales(Shop.in_folder(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes, with thresholds at 80% and 95% of cumulative revenue."""
    return catalogue.product_abc_classes(Shop.in_folder(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat buyer counts and repurchase intervals per product."""
    return catalogue.repurchase_intervals(Shop.in_folder(spark, data_dir))


def top_customers_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by revenue."""
    return customers.top_customers_ranked(Shop.in_folder(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each buyer."""
    return customers.customer_rfm(Shop.in_folder(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for buyer cohorts defined by month of first order."""
    return customers.cohort_retention(Shop.in_folder(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer identities by clustering accounts that share contact details."""
    return customers.customer_identity_clusters(Shop.in_folder(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least five carts."""
    return baskets.products_bought_together(Shop.in_folder(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets in carts as candidates for product bundles."""
    return baskets.frequent_product_sets(Shop.in_folder(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return baskets.product_centrality(Shop.in_folder(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that have at least 40% of their buyers in common."""
    return baskets.similar_products(Shop.in_folder(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize sketches per category and month, then estimate distinct buyers per period."""
    sketches = estimates.buyer_sketches(Shop.in_folder(spark, data_dir))
    return estimates.distinct_buyers(materialize(sketches, "buyer-sketches"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate order value percentiles per city."""
    return estimates.order_value_quantiles(Shop.in_folder(spark, data_dir))


def approx_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 0.5% of all cart line items."""
    return estimates.bestsellers(Shop.in_folder(spark, data_dir))


def sampled_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly revenue from a 10% sample of carts."""
    return estimates.sampled_monthly_revenue(Shop.in_folder(spark, data_dir))
