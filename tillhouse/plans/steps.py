"""Individual load and fact table transformations, exposed for debugging unexpected results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillhouse import schemas
from tillhouse.analytics import sales
from tillhouse.functions.dates import utc_day
from tillhouse.loads import from_feeds
from tillhouse.operators import decode, feeds, flatten
from tillhouse.plans.working import working_warehouse
from tillhouse.quality import stored
from tillhouse.sources import database
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Shop

_RESPONSE_KEY = ("payload_id", "attempt")
_JSON_TEXT_EXPR = "IF(value IS NULL, NULL, text) AS json_text"


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return Shop.in_folder(spark, data_dir).api_responses.dropDuplicates(_RESPONSE_KEY)


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each raw response body is valid JSON."""
    parsed = decode.parse_plain(_read_responses(spark, data_dir))
    return parsed.selectExpr(*_RESPONSE_KEY, "plain IS NOT NULL AS is_json")


def salvage_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON from each response, stripping any non-JSON prefix."""
    salvaged = decode.salvage(decode.parse_plain(_read_responses(spark, data_dir)))
    return salvaged.selectExpr(*_RESPONSE_KEY, "route", _JSON_TEXT_EXPR)


def unwrap_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON from each response, stripping any non-JSON prefix and proxy envelope."""
    unwrapped = decode.unwrap(
        decode.salvage(decode.parse_plain(_read_responses(spark, data_dir)))
    )
    return unwrapped.selectExpr(*_RESPONSE_KEY, "unwrapped", _JSON_TEXT_EXPR)


def validate_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected responses by status code and payload shape."""
    classified = decode.classify_responses(_read_responses(spark, data_dir))
    return classified.groupBy("status_code", "outcome", "shape").agg(
        count("*").alias("answers")
    )


def clean_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned coordinates of each user record."""
    records = feeds.deduplicate_deliveries(
        Shop.in_folder(spark, data_dir).user_feed
    ).selectExpr(
        "*",
        "address.geolocation.lat AS lat_text",
        "address.geolocation.long AS lng_text",
    )
    raw_columns = ("record_id", "lat_text", "lng_text")
    return flatten.customer_rows(records, *raw_columns).select(
        *raw_columns, "lat", "lng"
    )


def clean_cart_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date of each cart record."""
    records = feeds.deduplicate_deliveries(Shop.in_folder(spark, data_dir).cart_feed)
    return flatten.cart_rows(records, "record_id", "date_text").drop(
        "id", "customer_id"
    )


def null_safe_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user records per run, with non-null counts for one field of each nested struct."""
    records = feeds.deduplicate_deliveries(Shop.in_folder(spark, data_dir).user_feed)
    non_null_counts = (
        count(name).alias(f"with_{name}") for name in ("first_name", "city", "lat")
    )
    customers = flatten.customer_rows(records, "run_at")
    return customers.groupBy("run_at").agg(
        count("*").alias("records"), *non_null_counts
    )


def audit_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feeds and count rows per table and audit timestamp."""
    warehouse = working_warehouse(spark, data_dir, *schemas.SHOP_TABLES)
    from_feeds.load_feeds(
        warehouse, Shop.in_folder(spark, data_dir), *from_feeds.FULL_LOAD
    )
    return stored.rows_by_stamp(Shop(warehouse.read))


def scan_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and freshness of the four stored tables."""
    return stored.table_summary(Shop.in_folder(spark, data_dir))


def jdbc_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the upserted products through an embedded database. Requires a local session."""
    shop = Shop.in_folder(spark, data_dir)
    merged = from_feeds.upserted_products(shop.products, shop.product_feed)
    with database.embedded_database(spark) as target:
        database.publish(spark, {"products": merged}, target)
        return materialize(
            database.read_published(spark, target, "products"), "published"
        )


def join_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join line items to carts, adding the cart date and customer."""
    shop = Shop.in_folder(spark, data_dir)
    lines = sales.join_carts(shop.cart_items, shop)
    return lines.select("cart_id", "cart_date", "customer_id", "product_id", "quantity")


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join line items to carts and products, adding product name, category and price."""
    lines = sales.sales_lines(Shop.in_folder(spark, data_dir))
    return lines.select(
        "cart_id", "product_id", "quantity", "product_name", "category", "price"
    )


def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join sales lines to customers, adding the username and city."""
    fact = sales.fact_sales_line(Shop.in_folder(spark, data_dir))
    return fact.select("cart_id", "product_id", "customer_id", "username", "city")


def line_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact table rows per line id."""
    fact = sales.fact_sales_line(Shop.in_folder(spark, data_dir))
    return fact.groupBy("line_id").agg(count("*").alias("lines"))


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price, quantity and revenue of each sales line."""
    lines = sales.sales_lines(Shop.in_folder(spark, data_dir))
    return lines.select("cart_id", "product_id", "price", "quantity", "line_revenue")


def sales_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the UTC sales date of each cart."""
    carts = Shop.in_folder(spark, data_dir).carts.selectExpr(
        "id AS cart_id", "cart_date"
    )
    return carts.withColumn("sales_date", utc_day("cart_date"))
