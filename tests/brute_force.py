"""Slow, row-by-row Python reference implementations of the API loads, to verify the Spark jobs."""

import json
import re
from collections import Counter
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from tests.support import read_dicts

INVALID_JSON = object()
TABLE_BY_RESOURCE = {"products": "products", "users": "customers", "carts": "carts"}
TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def parse_json(text):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID_JSON


def decode(body) -> tuple[str, bool, object]:
    """Return a response body's parse method, whether an envelope was unwrapped, and its value."""
    json_candidate = re.fullmatch(
        r"(?>(?:.*?Markdown Content:\n)?)[^\[{]*(.*)", body or "", re.DOTALL
    )[1]
    for method, value in (
        ("plain", parse_json(body)),
        ("salvaged", parse_json(json_candidate.strip())),
    ):
        match value:
            case {"data": {"content": str(inner)}} if (
                parse_json(inner) is not INVALID_JSON
            ):
                return method, True, parse_json(inner)
            case _ if value is not INVALID_JSON:
                return method, False, value
    return "failed", False, INVALID_JSON


def type_name(value) -> str:
    return TYPE_NAMES.get(type(value), "number")


def read_fetched_pages(data_dir: str) -> list[dict]:
    """Return requests sorted by id, each with its parsed ``value`` (None if the fetch failed)."""
    payload_by_id = {}
    for response in sorted(
        read_dicts(data_dir, "api_responses"), key=lambda r: r["attempt"]
    ):
        value = decode(response["body"])[2]
        is_status_ok = response["status_code"] not in (None, *range(400, 600))
        if (
            is_status_ok
            and 1 <= response["attempt"] <= 5
            and isinstance(value, list | dict)
        ):
            payload_by_id.setdefault(response["payload_id"], value)
    requests = sorted(
        read_dicts(data_dir, "api_requests"), key=lambda r: r["payload_id"]
    )
    return [
        request | {"value": payload_by_id.get(request["payload_id"])}
        for request in requests
    ]


def elements(pages: list[dict]):
    for page in pages:
        if isinstance(page["value"], list):
            yield from (
                (page, position, record)
                for position, record in enumerate(page["value"])
            )


def parse_coordinate(value):
    try:
        return (
            float(value)
            if str(value).isascii() and not isinstance(value, bool)
            else None
        )
    except (TypeError, ValueError):
        return None


def parse_timestamp(text):
    time_pattern = r"([01]\d|2[0-3])(:\d\d(:\d\d(\.\d+)?)?)?(Z|[+-]\d\d(:?[0-5]\d)?)?"
    if not re.fullmatch(
        rf"\d{{4}}-\d\d-\d\d([T ]{time_pattern})?", str(text), re.ASCII
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    timestamp = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return timestamp if abs(timestamp.utcoffset()) <= timedelta(hours=18) else None


@dataclass
class RecordReader:
    """Parses the fields of one record and collects validation errors in ``faults``."""

    faults: set = field(default_factory=set)

    def nested(self, value, expected_type):
        if value and not isinstance(value, expected_type):
            self.faults.add("bad_nesting")
        return value if isinstance(value, expected_type) else expected_type()

    def number(self, value, is_valid=lambda number: True):
        if value is None:
            return None
        numeric_match = re.fullmatch(
            r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", str(value), re.ASCII
        )
        if numeric_match and is_valid(Decimal(str(value))):
            return Decimal(str(value))
        self.faults.add("bad_number")
        return None

    def whole(self, value, bits):
        limit = 2 ** (bits - 1)
        number = self.number(value, lambda n: -limit <= n < limit and n % 1 == 0)
        return None if number is None else int(number)

    def price(self, value):
        number = self.number(value, lambda n: abs(n) < Decimal("9999999999.995"))
        return (
            None
            if number is None
            else number.quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
        )

    def texts(self, parent, *keys):
        values = (parent.get(key) for key in keys)
        return [v if v is None or isinstance(v, str) else json.dumps(v) for v in values]

    def products(self, record):
        rating = self.nested(record.get("rating"), dict)
        rate = self.number(rating.get("rate"))
        return [
            *self.texts(record, "title"),
            self.price(record.get("price")),
            *self.texts(record, "description", "category", "image"),
            None if rate is None else float(rate),
            self.whole(rating.get("count"), 32),
        ]

    def users(self, record):
        address = self.nested(record.get("address"), dict)
        geolocation = self.nested(address.get("geolocation"), dict)
        return [
            *self.texts(record, "email", "username"),
            *self.texts(self.nested(record.get("name"), dict), "firstname", "lastname"),
            *self.texts(address, "city", "street"),
            self.whole(address.get("number"), 32),
            *self.texts(address, "zipcode"),
            *(parse_coordinate(geolocation.get(axis)) for axis in ("lat", "long")),
            *self.texts(record, "phone"),
        ]

    def carts(self, record):
        lines = []
        for line in self.nested(record.get("products"), list):
            if isinstance(line, dict):
                product_id = self.whole(line.get("productId"), 64)
                lines.append((product_id, self.whole(line.get("quantity"), 32)))
            else:
                self.faults.add("bad_nesting")
        return [
            self.whole(record.get("userId"), 64),
            parse_timestamp(record.get("date")),
            lines,
        ]


def parse_record(resource: str, record) -> tuple[str | None, list]:
    """Return a record's validation error (None if valid) and its parsed values, id first."""
    if not isinstance(record, dict):
        return "not_object", []
    if record.get("id") is None:
        return "missing_id", []
    reader = RecordReader()
    values = [reader.whole(record["id"], 64), *getattr(reader, resource)(record)]
    return min(reader.faults, default=None), values


class InMemoryWarehouse:
    """In-memory model of the four warehouse tables that loads a data directory's API traffic."""

    def __init__(self, data_dir: str, empty: bool = False):
        def read_initial_rows(name):
            return (
                []
                if empty
                else [tuple(row.values()) for row in read_dicts(data_dir, name)]
            )

        self.keyed = {
            name: {r[0]: r for r in read_initial_rows(name)}
            for name in TABLE_BY_RESOURCE.values()
        }
        self.lines = read_initial_rows("cart_items")
        self.pages = read_fetched_pages(data_dir)
        self.runs = sorted({page["run_at"] for page in self.pages})

    def rows(self, name: str) -> list[tuple]:
        return self.lines if name == "cart_items" else list(self.keyed[name].values())

    def stamps(self) -> Counter:
        table_names = (*self.keyed, "cart_items")
        return Counter(
            (name, row[-1]) for name in table_names for row in self.rows(name)
        )

    def pages_of(self, run_at, resource) -> list[dict]:
        return [
            p for p in self.pages if (p["run_at"], p["resource"]) == (run_at, resource)
        ]

    def batch(self, run_at, resource) -> tuple[int, int, int, list]:
        """Return the page, bad page and bad record counts, followed by the valid records."""
        pages = self.pages_of(run_at, resource)
        n_bad_pages = sum(
            not isinstance(p["value"], list) and p["value"] != {} for p in pages
        )
        parsed_records = [
            parse_record(resource, record) for _, _, record in elements(pages)
        ]
        valid_records = [values for error, values in parsed_records if not error]
        return (
            len(pages),
            n_bad_pages,
            len(parsed_records) - len(valid_records),
            valid_records,
        )

    def apply(
        self, run_at, resource, valid_records: list, complete: bool = True
    ) -> None:
        table = self.keyed[TABLE_BY_RESOURCE[resource]]
        if resource != "carts":
            table.update((values[0], (*values, run_at)) for values in valid_records)
            return
        batch_cart_ids = {values[0] for values in valid_records}
        self.lines = [
            line
            for line in self.lines
            if not complete and line[0] not in batch_cart_ids
        ]
        for cart_id, customer_id, date, lines in valid_records:
            table[cart_id] = (
                cart_id,
                customer_id,
                date,
                table[cart_id][3] if cart_id in table else run_at,
                run_at,
            )
            self.lines += [(cart_id, *line, run_at, run_at) for line in lines]

    def load(self, *resources: str) -> list[tuple]:
        """Load all runs in strict mode and return one report row per run and table."""
        report = []
        for run_at in self.runs:
            status = "loaded"
            for resource in resources or TABLE_BY_RESOURCE:
                n_pages, n_bad_pages, n_bad_records, valid_records = self.batch(
                    run_at, resource
                )
                if status != "loaded":
                    status = "skipped"
                elif n_bad_pages or n_bad_records or not n_pages:
                    status = "failed"
                else:
                    if resource == "carts":
                        self.before_last_carts = self.stamps()
                    self.apply(run_at, resource, valid_records)
                row_counts = {TABLE_BY_RESOURCE[resource]: len(valid_records)}
                if resource == "carts":
                    row_counts["cart_items"] = len(self.lines)
                for name, row_count in row_counts.items():
                    batch_rows = row_count if status == "loaded" else None
                    report.append(
                        (run_at, name, status, batch_rows, len(self.rows(name)))
                    )
        return report

    def load_tolerantly(self) -> list[tuple]:
        report = []
        for run_at in self.runs:
            for resource, name in TABLE_BY_RESOURCE.items():
                n_pages, n_bad_pages, n_bad_records, valid_records = self.batch(
                    run_at, resource
                )
                if n_pages:
                    self.apply(
                        run_at,
                        resource,
                        valid_records,
                        complete=not (n_bad_pages or n_bad_records),
                    )
                    row_counts = len(self.rows(name)), (
                        len(self.lines) if name == "carts" else None
                    )
                    report.append(
                        (
                            run_at,
                            resource,
                            n_bad_pages,
                            n_bad_records,
                            len(valid_records),
                            *row_counts,
                        )
                    )
        return report
