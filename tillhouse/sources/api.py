"""Fetch a DataFrame of page requests from the shop API or from recorded responses."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce
from http.client import HTTPException
from string import punctuation
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    element_at,
    expr,
    isnotnull,
    lit,
    ltrim,
    posexplode,
)

from tillhouse import schemas
from tillhouse.operators.decode import classify_responses, filter_parsed
from tillhouse.operators.skew import as_lookup
from tillhouse.sources.scratch import materialize

# Retry policy: the backoff before each attempt and the per-attempt timeout.
BACKOFF_SECONDS = (0, 2, 4, 8, 16)
MAX_ATTEMPTS = len(BACKOFF_SECONDS)
TIMEOUT_SECONDS = 30

RESOURCES = ("products", "users", "carts")
HEADERS = {"Accept": "application/json", "User-Agent": "tillhouse"}

Response = tuple[int | None, str | None]
_RESPONSE_SCHEMA = f"{schemas.API_RESPONSES}, url STRING, error STRING"


class Source(Protocol):
    """A source of responses to page requests."""

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return attempts as ``schemas.API_RESPONSES``, plus ``url`` and ``error`` if known."""


@dataclass(frozen=True)
class RecordedSource:
    """Replays recorded responses offline with no backoff. Missing responses count as timeouts."""

    responses: DataFrame

    def answers(self, requests: DataFrame) -> DataFrame:
        attempts = self.responses.where(f"attempt BETWEEN 1 AND {MAX_ATTEMPTS}")
        attempts = attempts.selectExpr(
            "*", "STRING(NULL) AS url", "STRING(NULL) AS error"
        )
        return attempts.join(as_lookup(requests), "payload_id", "left_semi")


def http_get(url: str) -> Response:
    """Send a GET request and return its status and body. Raise if no complete response arrives."""
    request = Request(quote(url, safe=punctuation), headers=HEADERS)
    try:
        response = urlopen(request, timeout=TIMEOUT_SECONDS)
    except HTTPError as http_error:
        response = http_error
    with response:
        content = response.read()
    try:
        return response.status, content.decode(
            response.headers.get_content_charset("utf-8-sig"), "replace"
        )
    except LookupError:
        return response.status, content.decode("utf-8", "replace")


@dataclass(frozen=True)
class LiveSource:
    """Requests each path under ``base_url`` from the executors.

    Requests are sent in rounds, one per attempt. Each round's responses are materialized before
    decoding, so losing an executor repeats only its unfinished requests, and no task sleeps
    during backoff. Concurrent requests are limited to ``tasks * connections_per_task``.
    """

    base_url: str
    tasks: int = 8
    connections_per_task: int = 4
    get: Callable[[str], Response] = http_get
    sleep: Callable[[float], None] = time.sleep

    def answers(self, requests: DataFrame) -> DataFrame:
        url = concat(lit(self.base_url.rstrip("/") + "/"), ltrim("path", lit("/")))
        pending = requests.select("payload_id", url.alias("url"))
        response_dfs = []
        for attempt, backoff in enumerate(BACKOFF_SECONDS, start=1):
            if response_dfs:
                accepted = filter_parsed(
                    classify_responses(response_dfs[-1]), "outcome = 'accepted'"
                )
                pending = materialize(
                    pending.join(accepted, "payload_id", "anti"), "retries"
                )
                if pending.isEmpty():
                    break
                self.sleep(backoff)
            send = partial(_send_requests, self.get, attempt, self.connections_per_task)
            batch = pending.repartition(self.tasks, "payload_id")
            response_dfs.append(
                materialize(batch.mapInPandas(send, _RESPONSE_SCHEMA), "answers")
            )
        return reduce(DataFrame.unionByName, response_dfs)


def _send_requests(
    get: Callable[[str], Response],
    attempt: int,
    connections: int,
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Send one task's requests in chunks to limit the response bodies held in memory."""

    def send_request(payload_id: int, url: str) -> tuple:
        try:
            response, error = get(url), None
        except (OSError, HTTPException) as exc:
            response, error = (None, None), f"{type(exc).__name__}: {exc}"
        return payload_id, attempt, datetime.now(UTC), *response, url, error

    chunk_size = 8 * connections
    with ThreadPoolExecutor(connections) as pool:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch[start : start + chunk_size]
                yield pd.DataFrame(
                    pool.map(send_request, chunk["payload_id"], chunk["url"])
                )


def build_run_requests(spark: SparkSession, run_at: datetime) -> DataFrame:
    """Build one run's requests for an API that serves each resource as a single page."""
    pages = spark.range(1).select(
        posexplode(lit(list(RESOURCES))).alias("page", "resource")
    )
    return pages.withColumn("run_at", lit(run_at)).selectExpr(
        f"unix_micros(run_at) * {len(RESOURCES)} + page AS payload_id",
        "run_at",
        "resource",
        "resource AS path",
    )


def total_backoff_seconds(attempts_column: str) -> Column:
    """Return the cumulative backoff in seconds for the attempt count in ``attempts_column``."""
    totals = [sum(BACKOFF_SECONDS[:count]) for count in range(1, MAX_ATTEMPTS + 1)]
    return element_at(lit(totals), col(attempts_column))


def fetch(requests: DataFrame, source: Source) -> DataFrame:
    """Return one row per request with its first accepted payload, or null if there is none.

    All failures are retried, including response bodies that cannot be decoded.
    """
    return fetch_with_errors(requests, source).drop("last_error", "path", "failures")


def fetch_with_errors(requests: DataFrame, source: Source) -> DataFrame:
    """Return the output of ``fetch`` with each request's ``path`` and list of ``failures``.

    Requests that exhaust their retries also have ``last_error``: the path and last failure as JSON.
    """
    first_accepted = expr(
        """min_by(struct(attempt, element_count, payload), IF(payload IS NULL, NULL, attempt))
           AS accepted"""
    )
    cause = (
        "IF(outcome = 'bad_body', IF(shape IS NULL, 'not_json', 'bad_shape'), outcome)"
    )
    failed_attempts = expr(
        f"""collect_set(struct(attempt, status_code, {cause} AS cause, body, url, error))
            FILTER (WHERE payload IS NULL) AS refused"""
    )
    responses = classify_responses(source.answers(requests))
    responses = responses.groupBy("payload_id").agg(first_accepted, failed_attempts)
    failures = """transform(array_repeat(0, attempts - INT(ok)),
                            (_, place) -> get(filter(refused, r -> r.attempt = place + 1), 0))"""
    last = "get(failures, attempts - 1)"
    last_error = f"""to_json(struct(path, ifnull({last}.cause, 'timeout') AS cause,
        {last}.status_code AS status_code, {last}.url AS url, {last}.error AS error))"""
    return (
        requests.join(responses, "payload_id", "left")
        .withColumn("attempts", coalesce("accepted.attempt", lit(MAX_ATTEMPTS)))
        .withColumn("ok", isnotnull("accepted"))
        .withColumn("failures", expr(failures))
        .select(
            "payload_id",
            "run_at",
            "resource",
            "ok",
            "attempts",
            total_backoff_seconds("attempts").alias("wait_seconds"),
            "accepted.element_count",
            "accepted.payload",
            expr(f"IF(ok, NULL, {last_error}) AS last_error"),
            "path",
            "failures",
        )
    )


def build_error_log(fetched: DataFrame) -> DataFrame:
    """Return one row per failed attempt in ``fetch_with_errors``. No response means a timeout."""
    return fetched.selectExpr(
        "*", "posexplode(failures) AS (place, failure)"
    ).selectExpr(
        "payload_id",
        "place + 1 AS attempt",
        "run_at",
        "resource",
        "path",
        "failure.status_code",
        "ifnull(failure.cause, 'timeout') AS cause",
        "failure.body",
        f"place + 1 = {MAX_ATTEMPTS} AS gave_up",
        "failure.url",
        "failure.error",
    )
