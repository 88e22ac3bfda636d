"""Tests that the main jobs return the same rows with whole-stage codegen, which other tests disable."""

import pytest

from tests.brute_force import InMemoryWarehouse
from tests.support import assert_same_rows
from tillhouse.plans.catalog import get_jobs

MAIN_JOBS = """fact_sales_line mart_sales_daily mart_sales_by_category mart_top_customers
    flatten_products flatten_customers cart_headers explode_cart_items decode_payloads
    fetch_payloads upsert_products upsert_customers upsert_carts refresh_cart_items""".split()


@pytest.fixture(scope="module")
def compiling(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.wholeStage", "true")
    return session


def test_nightly_load_matches_brute_force(compiling, awkward_dir):
    assert_same_rows(
        get_jobs()["nightly_load"](compiling, awkward_dir),
        InMemoryWarehouse(awkward_dir).load(),
    )
