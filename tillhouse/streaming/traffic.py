"""Streaming jobs for API payload ingestion and request deadline monitoring."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit, zeroifnull

from tillhouse import schemas
from tillhouse.functions.dates import utc_hour
from tillhouse.operators.decode import classify_responses
from tillhouse.operators.skew import as_lookup
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Edits, StoredTable, Warehouse
from tillhouse.streaming.runner import MicroBatch, StreamJob

INTAKE_TABLES = {
    "accepted_payloads": StoredTable(
        "payload_id BIGINT, attempt INT, received_at TIMESTAMP, element_count INT, payload STRING"
    ),
    "rejected_answers": StoredTable(f"{schemas.API_RESPONSES}, outcome STRING"),
    "intake_by_hour": StoredTable(
        "hour_start TIMESTAMP, outcome STRING, responses BIGINT, element_count BIGINT"
    ),
}
DEADLINE_TABLES = {
    "open_requests": StoredTable(
        "payload_id BIGINT, run_at TIMESTAMP, resource STRING"
    ),
    "open_answers": StoredTable(
        "payload_id BIGINT, attempt INT, received_at TIMESTAMP, status_code INT"
    ),
    "served_requests": StoredTable("payload_id BIGINT", sorted_by="payload_id"),
}

_RESPONSE_KEY = ["payload_id", "attempt"]
_DEADLINE_EXPR = "run_at + INTERVAL 1 HOUR"
_WITHIN_DEADLINE = f"received_at BETWEEN run_at AND {_DEADLINE_EXPR}"


def build_payload_ingestion_job(
    responses: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Build the streaming job that deduplicates and classifies API responses.

    Each response is appended once to ``accepted_payloads`` or ``rejected_answers``, and
    ``intake_by_hour`` holds hourly counts by outcome. Duplicates share the same ``received_at``,
    so deduplication only scans stored responses from the batch's earliest timestamp onward.
    """

    def build_edits(batch: MicroBatch) -> Edits:
        earliest_micros = batch.rows.selectExpr(
            "unix_micros(min(received_at))"
        ).first()[0]
        if earliest_micros is None:
            return Edits()
        new_responses = batch.rows.dropDuplicates(_RESPONSE_KEY)
        for table in ("accepted_payloads", "rejected_answers"):
            existing = warehouse.read(table).filter(
                f"received_at >= timestamp_micros({earliest_micros})"
            )
            new_responses = new_responses.join(existing, _RESPONSE_KEY, "left_anti")
        rejected_body = expr("IF(payload IS NULL, body, NULL)")
        classified = (
            classify_responses(new_responses)
            .withColumn("body", rejected_body)
            .drop("shape")
        )
        classified = materialize(classified, "new")
        increments = classified.select(
            utc_hour("received_at").alias("hour_start"),
            "outcome",
            lit(1).alias("responses"),
            zeroifnull("element_count").alias("element_count"),
        )
        hourly_totals = (
            increments.unionByName(warehouse.read("intake_by_hour"))
            .groupBy("hour_start", "outcome")
            .agg(*(F.sum(name).alias(name) for name in ("responses", "element_count")))
        )
        accepted = classified.filter("outcome = 'accepted'").drop(
            "status_code", "body", "outcome"
        )
        rejected = classified.filter("outcome <> 'accepted'").drop(
            "element_count", "payload"
        )
        return Edits(
            replace={"intake_by_hour": hourly_totals},
            append={"accepted_payloads": accepted, "rejected_answers": rejected},
        )

    return StreamJob("payload_intake", responses, warehouse, INTAKE_TABLES, build_edits)


def build_deadline_monitoring_job(
    requests: DataFrame, responses: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Build the streaming job that tracks requests with no successful response within one hour.

    ``open_requests`` holds these requests. ``open_answers`` holds their responses, plus responses
    whose request may not have arrived yet. Served requests are removed from both tables, so they
    hold only the backlog, not the full history. The IDs of served requests are retained in
    ``served_requests`` to filter out any later events for them.
    """

    def build_edits(batch: MicroBatch) -> Edits:
        already_served_ids = warehouse.read("served_requests").filter(
            batch.covering("payload_id")
        )
        new_events = batch.rows.join(already_served_ids, "payload_id", "left_anti")

        def union_with_new_events(table: str, condition: str) -> DataFrame:
            existing = warehouse.read(table)
            return existing.unionByName(
                new_events.filter(condition).select(*existing.columns)
            )

        open_requests = union_with_new_events("open_requests", "attempt IS NULL")
        open_responses = union_with_new_events("open_answers", "attempt IS NOT NULL")
        successes = open_responses.filter("status_code BETWEEN 200 AND 299")
        on_time_successes = successes.join(open_requests, "payload_id").filter(
            _WITHIN_DEADLINE
        )
        served_ids = as_lookup(on_time_successes.select("payload_id").distinct())
        return Edits(
            replace={
                "open_requests": open_requests.join(
                    served_ids, "payload_id", "left_anti"
                ),
                "open_answers": open_responses.distinct().join(
                    served_ids, "payload_id", "left_anti"
                ),
            },
            append={"served_requests": served_ids.sortWithinPartitions("payload_id")},
        )

    events = requests.drop("path").unionByName(
        responses.drop("body"), allowMissingColumns=True
    )
    return StreamJob("deadlines", events, warehouse, DEADLINE_TABLES, build_edits)


def get_overdue_requests(
    warehouse: Warehouse, now: datetime | None = None
) -> DataFrame:
    """Return open requests past their one-hour deadline, with their on-time response counts.

    If ``now`` is omitted, the streams are assumed to have ended and all open requests are overdue.
    """
    overdue = warehouse.read("open_requests")
    if now:
        overdue = overdue.filter(expr(_DEADLINE_EXPR) < now)
    return (
        overdue.join(warehouse.read("open_answers"), "payload_id")
        .unionByName(overdue, allowMissingColumns=True)
        .groupBy(*overdue.columns)
        .agg(count_if(expr(_WITHIN_DEADLINE)).alias("timely_answers"))
    )
