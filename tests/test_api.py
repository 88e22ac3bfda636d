"""Tests for the live API source with mocked network calls. All URLs are fictitious."""

import io
import json
from email.message import Message
from pathlib import Path
from urllib.error import HTTPError
from urllib.response import addinfourl
from uuid import uuid4

import pytest

from tests.support import assert_same_rows, utc_datetime, create_df, to_tuples
from tillhouse import schemas
from tillhouse.sources import api

RUN_AT = utc_datetime("2025-01-01")
RESPONSE_SCRIPTS = {
    "prompt": [(200, "[1, 2]")],
    "flaky": [(None, None), (503, "[]"), (200, "<html>"), (200, 'via {"a": 1}')],
    "down": [(404, "[]")] * 5,
}


class ScriptedApi:
    """Fake API with scripted responses per path. Tracks calls in files so executors share counts."""

    def __init__(self, folder: Path):
        self.folder = folder

    def calls(self, path: str) -> int:
        return len(list(self.folder.glob(f"{path}-*")))

    def __call__(self, url: str):
        path = url.removeprefix("https://shop.example/v1/")
        response = RESPONSE_SCRIPTS[path][self.calls(path)]
        (self.folder / f"{path}-{uuid4()}").touch()
        return response


def fetch_live(spark, tmp_path, *paths):
    rows = [(2**60 + n, RUN_AT, "products", f"/{path}") for n, path in enumerate(paths)]
    server, delays = ScriptedApi(tmp_path), []
    source = api.LiveSource(
        "https://shop.example/v1/", tasks=2, get=server, sleep=delays.append
    )
    return (
        api.fetch(create_df(spark, schemas.API_REQUESTS, rows), source),
        server,
        delays,
    )


def test_retries_all_failure_types_with_exponential_backoff(spark, tmp_path):
    payloads, server, delays = fetch_live(spark, tmp_path, *RESPONSE_SCRIPTS)
    assert_same_rows(
        payloads.drop("run_at", "resource"),
        [
            (2**60, True, 1, 0, 2, "[1, 2]"),
            (2**60 + 1, True, 4, 14, None, '{"a": 1}'),
            (2**60 + 2, False, 5, 30, None, None),
        ],
    )
    assert payloads.filter("ok").count() == 2
    assert [server.calls(path) for path in RESPONSE_SCRIPTS] == [1, 4, 5]
    assert delays == [2, 4, 8, 16]


def test_no_backoff_when_all_requests_succeed(spark, tmp_path):
    assert fetch_live(spark, tmp_path, "prompt")[2] == []


def test_payload_ids_are_unique_across_runs(spark):
    requests_df = api.build_run_requests(spark, RUN_AT).unionByName(
        api.build_run_requests(spark, utc_datetime("2025-01-01T00:00:00.000001"))
    )
    rows = to_tuples(requests_df)
    assert len({row[0] for row in rows}) == 6
    assert rows[0][1:] == (RUN_AT, "products", "products")


def headers(content_type: str) -> Message:
    message = Message()
    message["Content-Type"] = content_type
    return message


@pytest.mark.parametrize(
    ("content_type", "encoding"),
    [
        ("application/json", "utf-8"),
        ("application/json", "utf-8-sig"),
        ("text/plain; charset=latin-1", "latin-1"),
        ("text/plain; charset=unheard-of", "utf-8"),
    ],
)
def test_http_get_requests_json_with_timeout_and_decodes_body(
    monkeypatch, content_type, encoding
):
    def fake_urlopen(request, timeout):
        assert (request.get_header("Accept"), timeout) == ("application/json", 30)
        return addinfourl(
            io.BytesIO('["é"]'.encode(encoding)), headers(content_type), "", 200
        )

    monkeypatch.setattr(api, "urlopen", fake_urlopen)
    assert api.http_get("https://shop.example/products") == (200, '["é"]')


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def fake_urlopen(request, timeout):
        raise HTTPError("", 429, "", headers("text/plain"), io.BytesIO(b"slow"))

    monkeypatch.setattr(api, "urlopen", fake_urlopen)
    assert api.http_get("https://shop.example/products") == (429, "slow")


def test_http_get_percent_encodes_url_without_double_encoding(monkeypatch):
    def fake_urlopen(request, timeout):
        raise ConnectionError(request.selector)

    monkeypatch.setattr(api, "urlopen", fake_urlopen)
    with pytest.raises(ConnectionError) as exc_info:
        api.http_get(
            "https://shop.example/products/category/men's café?tag=a%20b&page=2"
        )
    assert exc_info.value.args == (
        "/products/category/men's%20caf%C3%A9?tag=a%20b&page=2",
    )
