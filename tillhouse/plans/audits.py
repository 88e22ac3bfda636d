"""Data quality checks on API traffic, feeds and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import batches, stored, traffic
from tillhouse.sources import api
from tillhouse.sources.tables import Shop


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize retries and their causes per run and resource."""
    shop = Shop.in_folder(spark, data_dir)
    return traffic.summarize_fetch_reliability(
        shop.api_requests, api.RecordedSource(shop.api_responses)
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types seen in API payloads, with the first and last run of each."""
    shop = Shop.in_folder(spark, data_dir)
    source = api.RecordedSource(shop.api_responses)
    return traffic.detect_schema_drift(api.fetch(shop.api_requests, source))


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted, updated and rejected rows per feed run and table."""
    return batches.compute_load_counts(Shop.in_folder(spark, data_dir))


def delisted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products, users and carts that no longer appear in their feed."""
    return batches.find_delisted_records(Shop.in_folder(spark, data_dir))


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, why some cart lines contribute no revenue."""
    return stored.sales_reconciliation(Shop.in_folder(spark, data_dir))


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored tables for orphaned foreign keys, empty carts and duplicate lines."""
    return stored.integrity_audit(Shop.in_folder(spark, data_dir))


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistent category spellings and the revenue attributed to them in the marts."""
    return stored.category_spellings(Shop.in_folder(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and distinct values in each column of the four tables."""
    return stored.table_profile(Shop.in_folder(spark, data_dir))


def double_submitted_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carts that a customer resubmitted within ten minutes."""
    return stored.double_submitted_carts(Shop.in_folder(spark, data_dir))
