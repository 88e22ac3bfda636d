"""Streaming jobs that process all available input in a data directory, then stop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.loads import daily_mart
from tillhouse.plans.working import working_warehouse
from tillhouse.sources.tables import read_table
from tillhouse.streaming import carts, products, sessions, traffic
from tillhouse.streaming.runner import read_stream


def stream_payload_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify streamed API responses as accepted or rejected and count them by hour."""
    warehouse = working_warehouse(spark, data_dir)
    traffic.build_payload_ingestion_job(
        read_stream(spark, data_dir, "api_responses"), warehouse
    ).catch_up()
    return warehouse.read("intake_by_hour")


def stream_overdue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streamed requests with no successful response within an hour."""
    warehouse = working_warehouse(spark, data_dir)
    requests = read_stream(spark, data_dir, "api_requests")
    responses = read_stream(spark, data_dir, "api_responses")
    traffic.build_deadline_monitoring_job(requests, responses, warehouse).catch_up()
    return traffic.get_overdue_requests(warehouse)


def stream_upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed product feed into the products table and return the table."""
    warehouse = working_warehouse(spark, data_dir, "products")
    products.upsert_products(
        read_stream(spark, data_dir, "product_feed"), warehouse
    ).catch_up()
    return warehouse.read("products")


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streamed product records that change a price by 20% or more."""
    warehouse = working_warehouse(spark, data_dir)
    feed = read_stream(spark, data_dir, "product_feed")
    products.price_alerts(
        feed, read_table(spark, data_dir, "products"), warehouse
    ).catch_up()
    return warehouse.read("price_alerts")


def stream_cart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the cart feed into carts and cart_items, and return each cart with line totals."""
    warehouse = working_warehouse(spark, data_dir, "carts")
    carts.load_carts(read_stream(spark, data_dir, "cart_feed"), warehouse).catch_up()
    line_totals = (
        warehouse.read("cart_items")
        .groupBy(col("cart_id").alias("id"))
        .agg(count("*").alias("line_count"), F.sum("quantity").alias("units"))
    )
    return (
        warehouse.read("carts")
        .join(line_totals, "id", "left")
        .fillna({"line_count": 0})
    )


def stream_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily sales from the streamed cart feed, including updates to existing carts."""
    warehouse = working_warehouse(spark, data_dir)
    feed = read_stream(spark, data_dir, "cart_feed")
    carts.maintain_daily_sales(
        feed, read_table(spark, data_dir, "products"), warehouse
    ).catch_up()
    return daily_mart.to_dashboard_view(warehouse.read("live_daily_sales"))


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by cart count per one-day window, sliding every six hours."""
    warehouse = working_warehouse(spark, data_dir)
    carts.maintain_trending_products(
        read_stream(spark, data_dir, "cart_feed"), warehouse
    ).catch_up()
    return warehouse.read("trending_products")


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's streamed carts, allowing inactivity gaps of up to 30 minutes."""
    warehouse = working_warehouse(spark, data_dir)
    sessions.maintain_customer_sessions(
        read_stream(spark, data_dir, "carts"), warehouse
    ).catch_up()
    return warehouse.read("customer_sessions").drop("session_id")
