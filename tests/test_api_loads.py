"""Compare the jobs that process raw API data with their row-by-row reference implementations."""

import json
import math
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql.types import StructType

from tests import brute_force
from tests.brute_force import InMemoryWarehouse
from tests.support import query_duckdb, assert_same_rows, to_tuples, write_data_dir
from tillhouse import schemas
from tillhouse.plans import duckdb_sql


def get_job_name(test) -> str:
    return test.originalname.removeprefix("test_")


@pytest.fixture(scope="module")
def results(request, start_job, data_dir):
    selected_jobs = {
        get_job_name(test)
        for test in request.session.items
        if test.module is request.module
    }
    return {name: start_job(name, data_dir) for name in selected_jobs}


@pytest.fixture
def result(request, results):
    """Return the job output for the current test, which must be named ``test_<job name>``."""
    return results[get_job_name(request.node)].result()


def get_record_lineage(page, position):
    return page["payload_id"], position, page["run_at"], page["resource"]


def query_loaded_tables(warehouse: InMemoryWarehouse, output_dir, job_name: str):
    loaded_dir = write_data_dir(
        output_dir, **{name: warehouse.rows(name) for name in schemas.SHOP_TABLES}
    )
    return query_duckdb(loaded_dir, duckdb_sql.load_statements()[job_name])


def test_scan_records(result, data_dir):
    def parse_id(record):
        raw_id = record.get("id") if isinstance(record, dict) else None
        return brute_force.RecordReader().whole(raw_id, 64)

    expected = [
        (
            *get_record_lineage(page, position),
            brute_force.type_name(record),
            parse_id(record),
            json.dumps(record),
        )
        for page, position, record in brute_force.elements(
            brute_force.read_fetched_pages(data_dir)
        )
    ]
    actual = to_tuples(result)
    assert_same_rows(
        [(*row[:-1], json.dumps(json.loads(row[-1]))) for row in actual], expected
    )


def test_validate_records(result, data_dir):
    expected = [
        (*get_record_lineage(page, position), reason)
        for page, position, record in brute_force.elements(
            brute_force.read_fetched_pages(data_dir)
        )
        if page["resource"] in brute_force.TABLE_BY_RESOURCE
        and (reason := brute_force.parse_record(page["resource"], record)[0])
    ]
    assert expected
    assert_same_rows(result, expected)


def test_payload_schema_drift(result, data_dir):
    runs_by_field = defaultdict(list)

    def visit(page, path, value):
        runs_by_field[page["resource"], path, brute_force.type_name(value)].append(
            page["run_at"]
        )
        if isinstance(value, dict):
            for key, child in value.items():
                visit(page, f"{path}.{key}", child)
        elif isinstance(value, list):
            for child in value:
                visit(page, f"{path}[]", child)

    for page, _, record in brute_force.elements(
        brute_force.read_fetched_pages(data_dir)
    ):
        for key, value in record.items() if isinstance(record, dict) else ():
            visit(page, key, value)
    expected = [
        (*field, len(runs), min(runs), max(runs))
        for field, runs in runs_by_field.items()
    ]
    assert_same_rows(result, expected)


def test_nightly_load(result, data_dir):
    expected = InMemoryWarehouse(data_dir).load()
    assert {row[2] for row in expected} == {"loaded", "failed", "skipped"}
    assert_same_rows(result, expected)


def test_load_failures(result, data_dir):
    warehouse = InMemoryWarehouse(data_dir)
    expected = []
    failed_loads = {
        (run, table)
        for run, table, status, *_ in warehouse.load()
        if status == "failed"
    }
    for run, (resource, table) in product(
        warehouse.runs, brute_force.TABLE_BY_RESOURCE.items()
    ):
        if (run, table) not in failed_loads:
            continue
        pages = warehouse.pages_of(run, resource)
        failures_by_reason = defaultdict(list)
        for page in pages:
            if page["value"] != {} and not isinstance(page["value"], list):
                reason = "unexpected_object" if page["value"] else "request_failed"
                failures_by_reason[reason].append((page["payload_id"], None))
        for page, position, record in brute_force.elements(pages):
            if reason := brute_force.parse_record(resource, record)[0]:
                failures_by_reason[reason].append((page["payload_id"], position))
        summaries = [
            (reason, len(locations), *locations[0])
            for reason, locations in failures_by_reason.items()
        ]
        expected += [
            (run, resource, *row)
            for row in summaries or [("no_request", 0, None, None)]
        ]
    assert_same_rows(result, expected)


def test_load_products(result, data_dir):
    warehouse = InMemoryWarehouse(data_dir)
    warehouse.load("products")
    assert_same_rows(result, warehouse.rows("products"))


def test_load_customers(result, data_dir):
    warehouse = InMemoryWarehouse(data_dir)
    warehouse.load("users")
    assert_same_rows(result, warehouse.rows("customers"))


def test_load_carts_and_items(result, data_dir):
    warehouse = InMemoryWarehouse(data_dir)
    warehouse.load("carts")
    items_by_cart = defaultdict(list)
    for cart_id, product_id, quantity, _, updated_at in warehouse.lines:
        items_by_cart[cart_id].append((product_id, quantity, updated_at))
    expected = [
        cart + item
        for cart in warehouse.rows("carts")
        for item in items_by_cart[cart[0]] or [(None,) * 3]
    ]
    assert_same_rows(result, expected)


def test_load_with_quarantine(result, data_dir):
    expected = InMemoryWarehouse(data_dir).load_tolerantly()
    assert_same_rows(result, expected)


def test_resume_nightly_load(result, data_dir):
    warehouse = InMemoryWarehouse(data_dir)
    warehouse.load()
    phases = {"stopped": warehouse.before_last_carts, "resumed": warehouse.stamps()}
    expected = [
        (phase, *key, n)
        for phase, row_counts in phases.items()
        for key, n in row_counts.items()
    ]
    assert_same_rows(result, expected)


def test_load_into_database(result, data_dir):
    warehouse = InMemoryWarehouse(data_dir)
    expected = []
    warehouse.load()
    for name in schemas.SHOP_TABLES:
        columns = StructType.fromDDL(schemas.BY_TABLE[name]).names
        for row in warehouse.rows(name):
            sanitized_row = (
                None if isinstance(v, float) and not math.isfinite(v) else v
                for v in row
            )
            values = dict(zip(columns, sanitized_row), table_name=name)
            expected.append([values.get(column) for column in result.column_names])
    assert_same_rows(result, expected)
