"""Streaming jobs for the product feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, isnotnull, lit, timestamp_micros

from tillhouse.loads.from_feeds import feed_changes
from tillhouse.operators import feeds, flatten, merge
from tillhouse.operators.ordered import with_lag
from tillhouse.operators.skew import as_lookup
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Edits, StoredTable, Warehouse
from tillhouse.streaming.runner import MicroBatch, StreamJob

_PRICE_SCHEMA = (
    "product_id BIGINT, run_at TIMESTAMP, record_id BIGINT, price DECIMAL(12,2)"
)
_ORDER_COLUMNS = ["run_at", "record_id"]

ALERT_TABLES = {
    "latest_prices": StoredTable(
        _PRICE_SCHEMA, key="product_id", sorted_by="product_id"
    ),
    "past_prices": StoredTable(
        f"{_PRICE_SCHEMA}, replaced_by TIMESTAMP", sorted_by="replaced_by"
    ),
    "price_alerts": StoredTable(
        "record_id BIGINT, product_id BIGINT, run_at TIMESTAMP, "
        "old_price DECIMAL(12,2), new_price DECIMAL(12,2)",
        key="record_id",
        unique_key=False,
    ),
}


def upsert_products(feed: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Upsert the latest record for each id into ``products``.

    The latest record is kept in streaming state, so late-arriving older records have no effect.
    Each batch writes only the affected ids.
    """

    def build_edits(batch: MicroBatch) -> Edits:
        return Edits(merge={"products": batch.rows})

    latest = merge.get_latest_by_key(
        feed_changes(feed, flatten.product_rows), ["id"], ["change_order"]
    )
    tables = {"products": warehouse.tables["products"]}
    return StreamJob("products", latest, warehouse, tables, build_edits)


def price_alerts(
    feed: DataFrame, products: DataFrame, warehouse: Warehouse, min_percent: int = 20
) -> StreamJob:
    """Track large price changes in ``price_alerts``, using ``products`` for the initial prices.

    A late record can fall between two existing ones and create, update or retract an alert, so the
    full history is retained. ``latest_prices`` holds each product's latest price. Older prices are
    archived once in ``past_prices``, with an upper bound on when they were superseded. A batch
    reads only prices that may have been in effect since its earliest run, whatever the history size.
    """
    initial_prices = products.filter("price IS NOT NULL").selectExpr(
        "id AS product_id", "price"
    )

    def build_edits(batch: MicroBatch) -> Edits:
        min_run_micros = batch.rows.selectExpr("unix_micros(min(run_at))").first()[0]
        if min_run_micros is None:
            return Edits()
        min_run_at = timestamp_micros(lit(min_run_micros))
        product_ids = as_lookup(batch.rows.select("product_id").distinct())
        prices = (
            warehouse.read("past_prices")
            .filter(col("replaced_by") >= min_run_at)
            .unionByName(warehouse.read("latest_prices"), allowMissingColumns=True)
            .unionByName(initial_prices, allowMissingColumns=True)
            .filter(batch.covering("product_id"))
            .join(product_ids, "product_id", "left_semi")
            .unionByName(batch.rows, allowMissingColumns=True)
            .groupBy("product_id", *_ORDER_COLUMNS, "price")
            .agg(bool_or(isnotnull("replaced_by")).alias("filed"))
        )
        lag_columns = {
            f"old_{name}": name for name in (*_ORDER_COLUMNS, "price", "filed")
        }
        price_changes = with_lag(prices, ["product_id"], _ORDER_COLUMNS, **lag_columns)
        price_changes = materialize(
            price_changes.filter(col("run_at") >= min_run_at), "moves"
        )
        return _build_price_edits(batch, price_changes, min_percent)

    priced = feeds.drop_null_ids(feed).filter("price IS NOT NULL")
    records = priced.selectExpr("id AS product_id", "run_at", "record_id", "price")
    return StreamJob("price_alerts", records, warehouse, ALERT_TABLES, build_edits)


def _build_price_edits(
    batch: MicroBatch, price_changes: DataFrame, min_percent: int
) -> Edits:
    """Recompute alerts from the lagged ``old_`` columns and archive superseded prices."""
    alert_condition = (
        f"old_price > 0 AND 100 * abs(price - old_price) >= {min_percent} * old_price"
    )
    alerts = price_changes.filter(alert_condition).selectExpr(
        "record_id", "product_id", "run_at", "old_price", "price AS new_price"
    )
    superseded = price_changes.filter(
        "old_run_at IS NOT NULL AND NOT old_filed"
    ).selectExpr(
        "product_id",
        *(f"old_{name} AS {name}" for name in (*_ORDER_COLUMNS, "price")),
        "run_at AS replaced_by",
    )
    latest = merge.get_latest_by_key(
        price_changes.select(batch.rows.columns), ["product_id"], _ORDER_COLUMNS
    )
    return Edits(
        append={"past_prices": superseded.orderBy("replaced_by")},
        merge={
            "latest_prices": merge.as_changes(latest, "record_id").drop("updated_at"),
            "price_alerts": batch.replacing(price_changes.select("record_id"), alerts),
        },
    )
