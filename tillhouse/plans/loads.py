"""Batch jobs that load the warehouse from recorded API traffic and from the feeds."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.analytics import sales, views
from tillhouse.loads import daily_mart, from_feeds, nightly, report, stages
from tillhouse.plans.working import working_warehouse
from tillhouse.quality import stored
from tillhouse.sources import api, landing
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import Shop
from tillhouse.sources.warehouse import Warehouse


def _replay(warehouse: Warehouse, data_dir: str, **options) -> Warehouse:
    """Run the nightly load on the traffic recorded in ``data_dir`` and reopen the warehouse."""
    spark = warehouse.spark
    shop = Shop.in_folder(spark, data_dir)
    source = api.RecordedSource(shop.api_responses)
    nightly.run_nightly_load(
        spark, shop.api_requests, source, warehouse.root, **options
    )
    return Warehouse(spark, warehouse.root)


def nightly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all recorded runs and report each table's status and row count after each run."""
    warehouse = working_warehouse(spark, data_dir, *schemas.SHOP_TABLES)
    return report.table_log(_replay(warehouse, data_dir))


def load_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all recorded runs and report the cause and offending page of each failed stage."""
    return report.failure_log(_replay(working_warehouse(spark, data_dir), data_dir))


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded product pages and return the products table."""
    warehouse = working_warehouse(spark, data_dir, "products")
    return _replay(warehouse, data_dir, stages=[stages.PRODUCTS]).read("products")


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded user pages and return the customers table."""
    warehouse = working_warehouse(spark, data_dir, "customers")
    return _replay(warehouse, data_dir, stages=[stages.CUSTOMERS]).read("customers")


def load_carts_and_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded cart pages and return every cart with its line items."""
    warehouse = working_warehouse(spark, data_dir, "carts", "cart_items")
    return sales.join_carts_to_lines(
        Shop(_replay(warehouse, data_dir, stages=[stages.CARTS]).read)
    )


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid data from the recorded runs and report what each stage quarantined."""
    warehouse = working_warehouse(spark, data_dir, *schemas.SHOP_TABLES)
    log = report.stage_log(_replay(warehouse, data_dir, tolerant=True))
    return log.drop("table_name", "status", "cause", "good_lines")


def resume_nightly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between the carts and cart_items writes, then resume the load.

    Returns the row counts per table and audit timestamp that readers see after each phase.
    """
    warehouse = working_warehouse(spark, data_dir, *schemas.SHOP_TABLES)
    shop = Shop.in_folder(spark, data_dir)
    load = nightly.NightlyLoad(warehouse)
    prepared = load.prepare_from_api(
        shop.api_requests, api.RecordedSource(shop.api_responses)
    )
    _interrupt_last_carts_stage(load, prepared)
    stopped_counts = _count_by_audit_timestamp(
        Warehouse(spark, warehouse.root), "stopped"
    )
    return stopped_counts.unionByName(
        _count_by_audit_timestamp(_replay(warehouse, data_dir), "resumed")
    )


def _interrupt_last_carts_stage(
    load: nightly.NightlyLoad, prepared: nightly.Prepared
) -> None:
    last_stage = next(
        (stage for stage in reversed(prepared.reports) if stage.loads_carts), None
    )

    def inject_failure(stage: report.StageReport, table: str) -> None:
        if stage is last_stage and table == "carts":
            raise InterruptedError

    with suppress(InterruptedError):
        load.commit(prepared, after_write=inject_failure)


def _count_by_audit_timestamp(warehouse: Warehouse, phase: str) -> DataFrame:
    return stored.rows_by_stamp(Shop(warehouse.read)).selectExpr(
        f"'{phase}' AS phase", "*"
    )


def nightly_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all recorded runs, register the views and return the daily sales view."""
    views.serve_views(
        _replay(working_warehouse(spark, data_dir, *schemas.SHOP_TABLES), data_dir)
    )
    return spark.table("mart_sales_daily")


def first_load_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the recorded pages as files, run an initial load and return the sales fact table."""
    shop = Shop.in_folder(spark, data_dir)
    landing_dir = new_scratch_path(spark, "landing")
    payloads = api.fetch(shop.api_requests, api.RecordedSource(shop.api_responses))
    landing.land_payloads(payloads, landing_dir)
    warehouse = working_warehouse(spark, data_dir)
    nightly.load_landed_files(warehouse, landing_dir)
    return sales.fact_sales_line(Shop(warehouse.read))


def _load_feed(
    spark: SparkSession, data_dir: str, load: from_feeds.FeedLoad
) -> DataFrame:
    warehouse = working_warehouse(spark, data_dir, load.table)
    from_feeds.load_feeds(warehouse, Shop.in_folder(spark, data_dir), load)
    return warehouse.read(load.table)


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product feed into the products table and return the table."""
    return _load_feed(spark, data_dir, from_feeds.UPSERT_PRODUCTS)


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the user feed into the customers table and return the table."""
    return _load_feed(spark, data_dir, from_feeds.UPSERT_CUSTOMERS)


def upsert_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cart feed into the carts table and return the table."""
    return _load_feed(spark, data_dir, from_feeds.UPSERT_CARTS)


def refresh_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh cart_items from the cart feed's latest run and return the table."""
    return _load_feed(spark, data_dir, from_feeds.REFRESH_CART_ITEMS)


def merge_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace line items only for carts in the cart feed and return the full cart_items table."""
    return _load_feed(spark, data_dir, from_feeds.MERGE_CART_ITEMS)


def resolve_customer_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cart feed into the legacy carts table, whose customer column is ``user_id``."""
    warehouse = working_warehouse(spark, data_dir, carts="carts_legacy")
    from_feeds.load_feeds(
        warehouse, Shop.in_folder(spark, data_dir), from_feeds.UPSERT_CARTS
    )
    return warehouse.read("carts")


def maintain_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the daily mart, update it incrementally after each feed run and return it."""
    warehouse = working_warehouse(spark, data_dir, "products", "carts", "cart_items")
    shop = Shop.in_folder(spark, data_dir)
    daily_mart.apply_runs(warehouse, shop.product_feed, shop.cart_feed)
    return daily_mart.to_dashboard_view(warehouse.read(daily_mart.TABLE))
