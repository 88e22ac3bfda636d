"""Streaming jobs for the cart feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, window

from tillhouse import schemas
from tillhouse.analytics import sales
from tillhouse.functions.dates import utc_day
from tillhouse.loads import daily_mart
from tillhouse.loads.from_feeds import feed_changes
from tillhouse.operators import feeds, flatten, merge
from tillhouse.operators.ordered import top_n_per_group
from tillhouse.sources.tables import Shop
from tillhouse.sources.warehouse import Edits, StoredTable, Warehouse
from tillhouse.streaming.runner import MicroBatch, StreamJob

SALES_TABLES = {
    "live_daily_sales": StoredTable(daily_mart.TOTALS_SCHEMA),
    "cart_sales": StoredTable(
        f"cart_id BIGINT, {daily_mart.TOTALS_SCHEMA}",
        key="cart_id",
        unique_key=False,
        sorted_by="cart_id",
    ),
}
TRENDING_TABLES = {
    "trending_products": StoredTable(
        "window_start TIMESTAMP, place INT, product_id BIGINT, cart_count BIGINT"
    )
}

_SNAPSHOT_RUN_KEY = "stream.carts.snapshot"


def load_carts(feed: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain the latest record per id in ``carts`` and the latest run's lines in ``cart_items``.

    Lines from a newer run overwrite the table and lines from the same run are appended. Late
    records from older runs update only the headers. ``snapshot_records`` tracks loaded records.
    """
    tables = {
        "carts": warehouse.tables["carts"],
        "cart_items": warehouse.tables["cart_items"],
        "snapshot_records": StoredTable("record_id BIGINT"),
        # Late records may change inserted_at only for carts that the stream inserted.
        "carts_before_stream": warehouse.tables["carts"],
    }
    customer_column = schemas.get_customer_column(warehouse.read("carts").columns)

    def build_edits(batch: MicroBatch) -> Edits:
        initial_carts = warehouse.read("carts_before_stream").select(
            "id", "inserted_at"
        )
        headers = (
            batch.rows.filter("header IS NOT NULL")
            .select("header.*")
            .join(initial_carts, "id", "left")
            .withColumn("inserted_at", coalesce("inserted_at", "first_run_at"))
            .withColumnRenamed("customer_id", customer_column)
        )
        edits = _build_snapshot_edits(
            batch.rows.filter("header IS NULL").drop("header"), warehouse
        )
        edits.merge["carts"] = headers
        return edits

    changes = feed_changes(feed, flatten.cart_rows)
    latest = merge.get_latest_by_key(
        changes, ["id"], ["change_order"], F.min("run_at").alias("first_run_at")
    )
    stream_df = latest.selectExpr("struct(*) AS header").unionByName(
        feed.select("record_id", "run_at", "id", "product_list"),
        allowMissingColumns=True,
    )
    return StreamJob("carts", stream_df, warehouse, tables, build_edits)


def _build_snapshot_edits(records: DataFrame, warehouse: Warehouse) -> Edits:
    stored_run = warehouse.progress.get(_SNAPSHOT_RUN_KEY, feeds.BEFORE_ALL_RUNS)
    batch_run = records.selectExpr("unix_micros(max(run_at))").first()[0]
    if batch_run is None or batch_run < stored_run:
        return Edits()
    new_df = feeds.deduplicate_deliveries(
        feeds.drop_null_ids(records).filter(f"run_at = timestamp_micros({batch_run})")
    )
    if batch_run == stored_run:
        new_df = new_df.join(
            warehouse.read("snapshot_records"), "record_id", "left_anti"
        )
    writes = {
        "cart_items": flatten.build_cart_items(new_df),
        "snapshot_records": new_df.select("record_id"),
    }
    if batch_run == stored_run:
        return Edits(append=writes)
    return Edits(replace=writes, progress={_SNAPSHOT_RUN_KEY: batch_run})


def maintain_daily_sales(
    feed: DataFrame, products: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Maintain daily totals in ``live_daily_sales`` from each cart's latest record.

    ``cart_sales`` stores each cart's contribution so it can be retracted when the cart changes.
    """

    def build_edits(batch: MicroBatch) -> Edits:
        cart_ids = batch.rows.selectExpr("id AS cart_id")
        lines = flatten.explode_cart_lines(batch.rows, "cart_date")
        new_totals = (
            sales.join_products(lines, Shop.of(products=products))
            .selectExpr("*", "price * quantity AS line_revenue")
            .groupBy("cart_id", utc_day("cart_date").alias("sales_date"))
            .agg(expr("1L AS orders"), *daily_mart.line_aggregates())
        )
        cart_sales = warehouse.read("cart_sales").withColumn("id", col("cart_id"))
        old_totals = cart_sales.filter(batch.covering("id")).join(
            cart_ids, "cart_id", "left_semi"
        )
        deltas = daily_mart.negate_totals(old_totals).unionByName(
            new_totals.drop("cart_id")
        )
        mart = daily_mart.apply_deltas(warehouse.read("live_daily_sales"), deltas)
        return Edits(
            replace={"live_daily_sales": mart},
            merge={"cart_sales": batch.replacing(cart_ids, new_totals)},
        )

    carts = flatten.cart_rows(feed, "run_at", "record_id", "product_list")
    return StreamJob(
        "sales_daily",
        feeds.get_latest_records(carts),
        warehouse,
        SALES_TABLES,
        build_edits,
    )


def maintain_trending_products(
    feed: DataFrame,
    warehouse: Warehouse,
    length: str = "24 hours",
    slide: str = "6 hours",
    limit: int = 5,
) -> StreamJob:
    """Maintain ``trending_products``: the top products by cart count per ``cart_date`` window.

    Counts never decrease, so the only candidates for a window's top N are its previous top N and
    the products whose counts changed in the batch.
    """

    def build_edits(batch: MicroBatch) -> Edits:
        candidates = (
            batch.rows.unionByName(warehouse.read("trending_products").drop("place"))
            .groupBy("window_start", "product_id")
            .agg(F.max("cart_count").alias("cart_count"))
        )
        order_by = [desc("cart_count"), "product_id"]
        top_products = top_n_per_group(candidates, ["window_start"], order_by, limit)
        return Edits(replace={"trending_products": top_products})

    carts = flatten.cart_rows(feeds.drop_null_ids(feed), "product_list")
    windowed = carts.withColumn(
        "window_start", window("cart_date", length, slide).start
    )
    counts = (
        flatten.explode_cart_lines(windowed, "window_start")
        .filter("product_id IS NOT NULL")
        .select("window_start", "product_id", "cart_id")
        .distinct()
        .groupBy("window_start", "product_id")
        .agg(count("*").alias("cart_count"))
    )
    return StreamJob(
        "trending_products", counts, warehouse, TRENDING_TABLES, build_edits
    )
