"""API reliability metrics and schema drift detection."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, to_json

from tillhouse.functions import json_sql
from tillhouse.operators.decode import classify_responses
from tillhouse.operators.records import split_records
from tillhouse.sources import api
from tillhouse.sources.scratch import materialize

_LEVELS_PER_PASS = 4


def summarize_fetch_reliability(requests: DataFrame, source: api.Source) -> DataFrame:
    """Summarize request outcomes and the causes of failed attempts per run and resource."""
    attempts = (
        classify_responses(source.answers(requests))
        .groupBy("payload_id")
        .agg(
            expr("min(IF(outcome = 'accepted', attempt, NULL)) AS served_at"),
            expr("collect_set(struct(attempt, outcome)) AS answers"),
        )
    )

    def count_failures_sql(outcome: str) -> str:
        failures = (
            f"filter(answers, a -> a.outcome = '{outcome}' AND a.attempt <= attempts)"
        )
        return f"coalesce(array_size({failures}), 0)"

    return (
        requests.join(attempts, "payload_id", "left")
        .selectExpr("*", f"coalesce(served_at, {api.MAX_ATTEMPTS}) AS attempts")
        .selectExpr(
            "*",
            "coalesce(served_at - 1, attempts) AS failed",
            f"{count_failures_sql('http_error')} AS http_errors",
            f"{count_failures_sql('bad_body')} AS bad_bodies",
        )
        .groupBy("run_at", "resource")
        .agg(
            count("*").alias("requests"),
            expr("count_if(served_at = 1) AS first_try"),
            expr("count_if(served_at IS NULL) AS gave_up"),
            expr("sum(failed - http_errors - bad_bodies) AS timeouts"),
            F.sum("http_errors").alias("http_errors"),
            F.sum("bad_bodies").alias("bad_bodies"),
            F.sum(api.total_backoff_seconds("attempts")).alias("wait_seconds"),
        )
    )


def detect_schema_drift(payloads: DataFrame) -> DataFrame:
    """Return the occurrence count and first and last run of each field path and JSON type.

    Each pass flattens a fixed number of nesting levels and counts their fields. Deeper values
    are materialized as JSON for the next pass, so any nesting depth is supported.
    """
    pending = split_records(payloads).filter(
        f"{json_sql.type_name('record')} = 'object'"
    )
    pending = pending.selectExpr(
        "resource",
        "run_at",
        "STRING(NULL) AS field_path",
        "record AS inside",
        "1L AS occurrences",
    )
    pass_results = []
    while not pass_results or not pending.isEmpty():
        fields = pending.selectExpr("*", "STRING(NULL) AS json_type")
        for _ in range(_LEVELS_PER_PASS):
            fields = _flatten_one_level(fields)
        field_counts = (
            fields.withColumn("inside", to_json("inside"))
            .groupBy("resource", "run_at", "field_path", "json_type", "inside")
            .agg(F.sum("occurrences").alias("occurrences"))
        )
        pass_results.append(materialize(field_counts, "fields"))
        pending = pass_results[-1].filter("inside IS NOT NULL").drop("json_type")
        pending = pending.withColumn("inside", expr(json_sql.parse("inside")))
    return (
        reduce(DataFrame.unionByName, pass_results)
        .filter("json_type IS NOT NULL")
        .groupBy("resource", "field_path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.min("run_at").alias("first_run_at"),
            F.max("run_at").alias("last_run_at"),
        )
    )


def _flatten_one_level(fields: DataFrame) -> DataFrame:
    """Explode ``inside`` into one row per child, keeping each parent row with a null ``inside``."""
    members = "map_entries(try_cast(inside AS MAP<STRING, VARIANT>))"
    # arrays_zip pads the shorter array with nulls, which gives every element a null key.
    elements = "arrays_zip(array(STRING(NULL)), try_cast(inside AS ARRAY<VARIANT>))"
    entries_type = "ARRAY<STRUCT<key: STRING, value: VARIANT>>"
    children = f"coalesce({members}, CAST({elements} AS {entries_type}), array())"
    path = """CASE WHEN child IS NULL THEN field_path
                   WHEN child.key IS NULL THEN concat(field_path, '[]')
                   ELSE concat_ws('.', field_path, child.key) END"""
    json_type = f"IF(child IS NULL, json_type, {json_sql.type_name('child.value')})"
    return (
        fields.selectExpr("*", f"explode(concat(array(NULL), {children})) AS child")
        .filter("child IS NULL OR child.value IS NOT NULL")
        .withColumns({"field_path": expr(path), "json_type": expr(json_type)})
        .withColumn(
            "inside", expr("IF(json_type IN ('object', 'array'), child.value, NULL)")
        )
        .drop("child")
    )
