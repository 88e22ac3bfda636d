"""Tests for physical plan properties that affect performance at scale."""

import re

from tillhouse.analytics import sales
from tillhouse.operators import merge
from tillhouse.plans import reports
from tillhouse.session import configure_session
from tillhouse.sources import api
from tillhouse.sources.tables import Shop


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_sales_fact_and_cube_do_not_force_broadcast(spread_out, small_dir, capsys):
    fact_df = sales.fact_sales_line(Shop.in_folder(spread_out, small_dir))
    plans = get_query_plan(fact_df, capsys) + get_query_plan(
        reports.sales_cube(spread_out, small_dir), capsys
    )
    assert not re.search("Broadcast|Cartesian|SinglePartition|Expand", plans)


def test_skewed_partition_is_split_when_joined_to_aggregate(spark, capsys):
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    skewed_df = session.range(0, 100_000, 1, 8).selectExpr(
        "IF(id % 9 = 0, id, 0) AS key", "id"
    )
    updates_df = skewed_df.filter("id < 50")
    merged_df = merge.replace_rows(
        skewed_df, updates_df.select("key").distinct(), updates_df
    )
    merged_df.toArrow()
    assert "skew=true" in get_query_plan(merged_df, capsys)


def test_top_n_limit_is_applied_before_shuffle(spread_out, small_dir, capsys):
    plan = get_query_plan(
        reports.top_products_per_category(spread_out, small_dir), capsys
    )
    assert "row_number(), 10, Partial" in plan


def test_fetch_parses_json_in_jvm_once_per_route(spark, small_dir, capsys):
    shop = Shop.in_folder(spark, small_dir)
    plan = get_query_plan(
        api.fetch(shop.api_requests, api.RecordedSource(shop.api_responses)), capsys
    )
    assert plan.count("from_json") == 3
    assert "Python" not in plan
