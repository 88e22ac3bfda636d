"""Test that streaming results are independent of arrival order, batching and restarts."""

from contextlib import suppress
from functools import partial
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException

from tests.support import (
    query_duckdb,
    assert_same_rows,
    utc_datetime,
    create_df,
    to_tuples,
    write_data_dir,
)
from tillhouse import schemas
from tillhouse.plans import duckdb_sql, streams
from tillhouse.plans.working import working_warehouse
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import carts, products, sessions, traffic
from tillhouse.streaming.runner import MicroBatch, read_stream

STREAMED_TABLES = {
    "stream_payload_intake": ["api_responses"],
    "stream_overdue_requests": ["api_requests", "api_responses"],
    "stream_upsert_products": ["product_feed"],
    "stream_price_alerts": ["product_feed"],
    "stream_cart_load": ["cart_feed"],
    "stream_sales_daily": ["cart_feed"],
    "stream_trending_products": ["cart_feed"],
    "stream_customer_sessions": ["carts"],
}
NUM_PARTS = 3


class IncrementalSource:
    """A data directory that receives streamed tables one file at a time, in random row order."""

    def __init__(self, source_dir: str, folder: Path, streamed_tables: list[str]):
        self.folder = folder
        self.parts = {}
        for name in schemas.BY_TABLE:
            table = pq.read_table(f"{source_dir}/{name}.parquet")
            if name not in streamed_tables:
                pq.write_table(table, folder / f"{name}.parquet")
                continue
            indices = Random(1).sample(range(len(table)), len(table))
            if "run_at" in table.column_names:
                # Keep the latest run out of the first part so it has an earlier run to supersede.
                run_times = table["run_at"].to_pylist()
                midpoint = len(indices) // 2
                indices[:midpoint] = sorted(
                    indices[:midpoint], key=lambda i: run_times[i] == max(run_times)
                )
            part_size = len(indices) // NUM_PARTS + 1
            self.parts[name] = [
                table.take(indices[n * part_size :][:part_size])
                for n in range(NUM_PARTS)
            ]
            (folder / f"{name}.parquet").mkdir()

    def deliver(self, part_index: int) -> None:
        for name, parts in self.parts.items():
            pq.write_table(
                parts[part_index],
                self.folder / f"{name}.parquet" / f"{part_index}.parquet",
            )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_recovers_from_crashes_before_and_after_commit(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    source = IncrementalSource(awkward_dir, tmp_path, STREAMED_TABLES[name])
    roots = []

    def get_or_create_warehouse(*args):
        roots[:] = roots or [working_warehouse(*args).root]
        return Warehouse(spark, roots[0])

    def run_stream():
        return getattr(streams, name)(spark, str(tmp_path))

    def run_with_crash_in(method_name: str):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Warehouse, method_name, lose_power)
            run_stream()

    monkeypatch.setattr(streams, "working_warehouse", get_or_create_warehouse)
    source.deliver(0)
    with monkeypatch.context() as compaction_patch:
        compaction_patch.setattr("tillhouse.sources.warehouse.MAX_CHANGE_SETS", 0)
        run_stream()
    source.deliver(1)
    run_with_crash_in("commit")
    run_with_crash_in("compact_when_due")
    source.deliver(2)
    assert_same_rows(
        run_stream(), query_duckdb(awkward_dir, duckdb_sql.load_statements()[name])
    )


def lose_power(*_):
    raise InterruptedError


def test_request_is_not_overdue_within_one_hour_deadline(spark, tmp_path):
    requests = [
        (1, utc_datetime("2025-01-01T02:00"), "carts", ""),
        (2, utc_datetime("2025-01-01T03:00"), "carts", ""),
    ]
    data_dir = write_data_dir(tmp_path, api_requests=requests)
    warehouse = working_warehouse(spark, data_dir)
    input_streams = (
        read_stream(spark, data_dir, name) for name in ("api_requests", "api_responses")
    )
    traffic.build_deadline_monitoring_job(*input_streams, warehouse).catch_up()
    overdue_df = traffic.get_overdue_requests(
        warehouse, now=utc_datetime("2025-01-01T04:00")
    )
    assert to_tuples(overdue_df) == [(*requests[0][:3], 0)]


def count_scanned_rows(spark, action) -> int:
    """Run ``action`` and return the total number of rows its tasks read from files."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    total = 0
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Long-running sessions evict skipped stages from the status store; they read no rows.
        with suppress(Py4JJavaError):
            total += status_store.lastStageAttempt(stage_id).inputRecords()
    return total


HOUR_EXPR = "timestamp_seconds(3600 * id)"
BATCH_COLUMNS = {
    "sessions": f"1L customer_id, {HOUR_EXPR} session_start, {HOUR_EXPR} session_end, 1L cart_count",
    "alerts": f"id product_id, {HOUR_EXPR} run_at, id record_id, CAST(1 AS DECIMAL(12,2)) price",
    "sales": "id, now() cart_date, array(struct(1L product_id, 1 quantity)) product_list",
    "deadlines": f"""id payload_id, {HOUR_EXPR} run_at, '' resource, {HOUR_EXPR} received_at, 200 status_code,
                     explode(IF(id = 7 AND :again, array(1), array(1, NULL))) attempt""",
}


@pytest.mark.parametrize("name", BATCH_COLUMNS)
def test_small_batch_avoids_full_history_scan(spark, empty_dir, name):
    session, history_size = spark.newSession(), 50_000
    session.conf.set("spark.sql.files.maxRecordsPerFile", 1000)
    warehouse = working_warehouse(session, empty_dir)
    open_stream = partial(read_stream, session, empty_dir)
    products_df = create_df(session, schemas.PRODUCTS, [(1,)])
    job = {
        "sessions": sessions.maintain_customer_sessions(
            open_stream("carts"), warehouse
        ),
        "alerts": products.price_alerts(
            open_stream("product_feed"), products_df, warehouse
        ),
        "sales": carts.maintain_daily_sales(
            open_stream("cart_feed"), products_df, warehouse
        ),
        "deadlines": traffic.build_deadline_monitoring_job(
            open_stream("api_requests"), open_stream("api_responses"), warehouse
        ),
    }[name]

    def process_batch(batch_id: int, start: int, end: int) -> None:
        query = f"SELECT {BATCH_COLUMNS[name]} FROM range({start}, {end})"
        warehouse.commit(
            job.to_edits(
                MicroBatch(batch_id, session.sql(query, {"again": batch_id > 0}))
            )
        )

    for table in job.tables.items():
        warehouse.declare(*table)
    process_batch(0, 0, history_size)
    warehouse.compact(job.tables)
    assert (
        0
        < count_scanned_rows(session, lambda: process_batch(1, 7, 8))
        < history_size / 2
    )
    assert name != "deadlines" or warehouse.read("open_answers").isEmpty()


def test_batch_with_all_products_scans_only_recent_prices(spark, empty_dir):
    session, num_runs = spark.newSession(), 1000
    session.conf.set("spark.sql.files.maxRecordsPerFile", 1000)
    warehouse = working_warehouse(session, empty_dir)
    feed_df = read_stream(session, empty_dir, "product_feed")
    job = products.price_alerts(
        feed_df, create_df(session, schemas.PRODUCTS, []), warehouse
    )

    def make_batch(batch_id: int, run_filter: str) -> MicroBatch:
        prices_df = session.range(50 * num_runs).selectExpr(
            "id % 50 AS product_id",
            "timestamp_seconds(id DIV 50) AS run_at",
            "id AS record_id",
            "CAST(CASE id DIV 50 WHEN 998 THEN 11 WHEN 999 THEN 12 ELSE 10 END AS DEC(12,2)) price",
        )
        return MicroBatch(
            batch_id,
            materialize(prices_df.filter(f"record_id DIV 50 {run_filter}"), "batch"),
        )

    for table in job.tables.items():
        warehouse.declare(*table)
    warehouse.commit(job.to_edits(make_batch(0, "<> 998")))
    assert warehouse.read("price_alerts").count() == 50
    late_batch = make_batch(1, "IN (997, 998)")
    assert (
        count_scanned_rows(session, lambda: warehouse.commit(job.to_edits(late_batch)))
        < 50 * num_runs / 10
    )
    assert warehouse.read("price_alerts").isEmpty()
    assert warehouse.read("past_prices").count() == 50 * (num_runs - 1)
