"""Sessionize a stream of carts by customer.

Spark's built-in session windows require a watermark, which would drop late-arriving carts, and
shuffle all of a customer's carts to a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count_if, unix_micros

from tillhouse.analytics import sales
from tillhouse.functions.dates import time_bucket
from tillhouse.operators.skew import as_lookup
from tillhouse.sources.warehouse import Edits, StoredTable, Warehouse
from tillhouse.streaming.runner import MicroBatch, StreamJob

SESSION_TABLES = {
    "customer_sessions": StoredTable(
        "customer_id BIGINT, session_start TIMESTAMP, session_end TIMESTAMP, cart_count BIGINT, "
        "session_id STRING",
        key="session_id",
        unique_key=False,
        sorted_by="session_start",
    )
}


def maintain_customer_sessions(
    carts: DataFrame, warehouse: Warehouse, gap_seconds: int = 1800
) -> StreamJob:
    """Build the streaming job that maintains ``customer_sessions``.

    A session is a sequence of a customer's carts at most ``gap_seconds`` apart. Each micro-batch
    is merged with its customers' stored sessions near the batch's time range, so a late-arriving
    cart can merge two sessions. No other sessions are read or written.
    """

    def build_edits(batch: MicroBatch) -> Edits:
        batch_customers = batch.rows.select("customer_id").distinct()
        in_time_range = batch.covering(
            "session_start", "session_end", gap_seconds * 10**6
        )
        existing = warehouse.read("customer_sessions").filter(in_time_range)
        existing = existing.join(as_lookup(batch_customers), "customer_id", "left_semi")
        sessions = merge_intervals(
            existing.drop("session_id").unionByName(batch.rows), gap_seconds
        )
        session_id = concat_ws("@", "customer_id", unix_micros("session_start"))
        sessions_with_id = sessions.withColumn("session_id", session_id)
        changes = batch.replacing(existing.select("session_id"), sessions_with_id)
        return Edits(merge={"customer_sessions": changes})

    intervals = carts.filter(sales.HAS_DATE_AND_CUSTOMER).selectExpr(
        "customer_id",
        "cart_date AS session_start",
        "cart_date AS session_end",
        "1L AS cart_count",
    )
    return StreamJob(
        "customer_sessions", intervals, warehouse, SESSION_TABLES, build_edits
    )


def merge_intervals(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each customer's time intervals that overlap or are at most ``gap_seconds`` apart.

    Intervals that start in the same ``gap_seconds``-wide time bucket always merge, so they are
    pre-aggregated. This limits skew: each customer's window has at most one row per bucket.
    """
    bucketed = _merge_by(
        intervals.withColumn("slot", time_bucket("session_start", gap_seconds)), "slot"
    )
    window = Window.partitionBy("customer_id").orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("session_start") - unix_micros(max_prior_end)
    flagged = bucketed.withColumn("opens", gap_micros > gap_seconds * 10**6)
    return _merge_by(
        flagged.withColumn("session", count_if("opens").over(window)), "session"
    )


def _merge_by(intervals: DataFrame, group_col: str) -> DataFrame:
    merged = intervals.groupBy("customer_id", group_col).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("cart_count").alias("cart_count"),
    )
    return merged.drop(group_col)
