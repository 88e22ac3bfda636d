"""Ingestion steps from response body to table row, each exposed as a standalone job."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.loads import stages
from tillhouse.operators import decode, feeds, flatten, records
from tillhouse.plans.working import working_warehouse
from tillhouse.sources import api
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Shop
from tillhouse.sources.warehouse import Edits, StoredTable


def fetch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each request with retries, then materialize and return the decoded payloads."""
    shop = Shop.in_folder(spark, data_dir)
    fetched = api.fetch(shop.api_requests, api.RecordedSource(shop.api_responses))
    return materialize(fetched, "payloads")


def fetch_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every failed attempt with its cause, and quarantine requests that never succeeded."""
    shop = Shop.in_folder(spark, data_dir)
    fetched = api.fetch_with_errors(
        shop.api_requests, api.RecordedSource(shop.api_responses)
    )
    fetched = materialize(fetched, "payloads")
    warehouse = working_warehouse(spark, data_dir)
    warehouse.declare("quarantine", StoredTable(stages.QUARANTINE))
    warehouse.commit(
        Edits(append={"quarantine": stages.bad_pages(fetched.filter("NOT ok"))})
    )
    return api.build_error_log(fetched).drop("url", "error")


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON from every logged response, reporting how it was parsed and its shape."""
    bodies = Shop.in_folder(spark, data_dir).api_responses.select(
        "payload_id", "attempt", "body"
    )
    return decode.decode_bodies(bodies.dropDuplicates(["payload_id", "attempt"])).drop(
        "body"
    )


def scan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the fetched payloads into individual records, preserving lineage and order."""
    return records.raw_records(fetch_payloads(spark, data_dir))


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine fetched records that would fail a load, and return the rejection reasons."""
    invalid = stages.bad_records(stages.checked_rows(fetch_payloads(spark, data_dir)))
    warehouse = working_warehouse(spark, data_dir)
    warehouse.declare("quarantine", StoredTable(stages.QUARANTINE))
    warehouse.commit(Edits(append={"quarantine": invalid}))
    return warehouse.read("quarantine").drop("content")


def flatten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the product feed into one row per record."""
    feed = feeds.deduplicate_deliveries(Shop.in_folder(spark, data_dir).product_feed)
    return flatten.product_rows(feed, "record_id", "run_at")


def flatten_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the user feed into one row per record, with numeric coordinates."""
    feed = feeds.deduplicate_deliveries(Shop.in_folder(spark, data_dir).user_feed)
    return flatten.customer_rows(feed, "record_id", "run_at")


def cart_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one header row per cart feed record, with its date parsed as a timestamp."""
    feed = feeds.deduplicate_deliveries(Shop.in_folder(spark, data_dir).cart_feed)
    return flatten.cart_rows(feed, "record_id", "run_at")


def explode_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each cart feed record into one row per cart line."""
    feed = feeds.deduplicate_deliveries(Shop.in_folder(spark, data_dir).cart_feed)
    return flatten.explode_cart_lines(feed, "record_id", "run_at").select(
        "record_id", "line_pos", "run_at", "cart_id", "product_id", "quantity"
    )
