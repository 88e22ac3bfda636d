"""Shuffle volume tests on synthetic data, with tables too large to broadcast."""

from contextlib import suppress
from decimal import Decimal
from functools import partial
from random import Random
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import assert_same_rows, utc_datetime, create_df, write_data_dir
from tillhouse import schemas
from tillhouse.analytics import customers, sales
from tillhouse.loads import daily_mart
from tillhouse.models import forecast
from tillhouse.operators import merge, skew
from tillhouse.plans.catalog import get_jobs
from tillhouse.plans.learning import FORECAST_START
from tillhouse.plans.working import working_warehouse
from tillhouse.session import configure_session
from tillhouse.sources.tables import Shop

PRODUCTS = 1000
CUSTOMERS = 300
CARTS = 6000
CART_SIZE = 5
LINE_COUNT = CARTS * CART_SIZE


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory):
    rng = Random(3)
    months = [utc_datetime(f"2024-{month:02d}-15") for month in range(1, 10)]
    return write_data_dir(
        tmp_path_factory.mktemp("shop"),
        products=[
            {"id": n, "price": Decimal(n), "category": f"kind {n % 7}"}
            for n in range(PRODUCTS)
        ],
        customers=[{"id": n, "city": f"town {n % 3}"} for n in range(CUSTOMERS)],
        carts=[
            (n, n % CUSTOMERS, rng.choice(months), months[-1]) for n in range(CARTS)
        ],
        cart_items=[
            (cart_id, product_id, 1)
            for cart_id in range(CARTS)
            for product_id in rng.sample(range(PRODUCTS), CART_SIZE)
        ],
    )


@pytest.fixture
def session(spark):
    """Return a session with a tiny broadcast threshold and AQE partition coalescing disabled."""
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "6k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def collect_stage_metrics(session, build_df) -> list:
    """Return metrics for the stages run while building and collecting a DataFrame."""
    sc, job_group = session.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "")
    try:
        build_df().toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In a long-running session, skipped stages may already be evicted from the status store.
        with suppress(Py4JJavaError):
            stages.append(status_store.lastStageAttempt(stage_id))
    return stages


def collect_job_stage_metrics(session, job_name: str, data_dir: str) -> list:
    return collect_stage_metrics(
        session, lambda: get_jobs()[job_name](session, data_dir)
    )


def count_shuffled_rows(stages: list) -> int:
    return sum(stage.shuffleWriteRecords() for stage in stages)


def test_centrality_does_not_reshuffle_lines_every_iteration(session, shop_dir):
    assert (
        count_shuffled_rows(
            collect_job_stage_metrics(session, "product_centrality", shop_dir)
        )
        < 13 * LINE_COUNT
    )


def test_recommendations_shuffle_pairs_once_and_candidates_as_arrays(session, shop_dir):
    assert (
        count_shuffled_rows(
            collect_job_stage_metrics(session, "product_recommendations", shop_dir)
        )
        < 13 * LINE_COUNT
    )


def test_sales_cube_aggregates_before_expanding_subtotals(session, shop_dir):
    assert (
        count_shuffled_rows(collect_job_stage_metrics(session, "sales_cube", shop_dir))
        < 4 * LINE_COUNT
    )


def simulate_large_input(session, monkeypatch, rows_per_task: int) -> None:
    session.conf.set("spark.sql.shuffle.partitions", "1")
    monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)


@pytest.mark.parametrize(
    "report",
    [sales.orders, partial(forecast.forecast_category_orders, start=FORECAST_START)],
)
def test_partial_cart_aggregation_preserves_results(
    session, data_dir, monkeypatch, report
):
    source_shop = Shop.in_folder(session, data_dir)
    repartitioned_df = source_shop.cart_items.repartition(5)
    shop = Shop.of(
        products=source_shop.products,
        carts=source_shop.carts,
        cart_items=repartitioned_df,
    )
    expected = report(shop).toArrow()
    simulate_large_input(session, monkeypatch, repartitioned_df.count() // 3)
    actual = report(shop).toArrow()
    assert actual.schema == expected.schema
    assert_same_rows(actual, expected)


def test_skewed_cart_uses_partial_aggregation(session, shop_dir, monkeypatch):
    simulate_large_input(session, monkeypatch, 2000)
    source_shop = Shop.in_folder(session, shop_dir)
    lines_df = session.range(0, LINE_COUNT, 1, 10).selectExpr(
        f"id DIV {LINE_COUNT} AS cart_id",
        f"id % {PRODUCTS} AS product_id",
        "1 AS quantity",
    )
    orders_df = sales.orders(
        Shop.of(
            products=source_shop.products, carts=source_shop.carts, cart_items=lines_df
        )
    )
    stages = collect_stage_metrics(session, lambda: orders_df)
    shuffle_counts = [
        (stage.shuffleReadRecords(), stage.shuffleWriteRecords()) for stage in stages
    ]
    assert (LINE_COUNT, 10) in shuffle_counts
    assert_same_rows(orders_df.select("cart_id", "units_sold"), [(0, LINE_COUNT)])


def test_aggregates_are_not_coalesced_into_too_few_partitions(
    session, shop_dir, monkeypatch
):
    min_tasks = 2 * session.sparkContext.defaultParallelism
    monkeypatch.setattr(skew, "ROWS_PER_TASK", (LINE_COUNT + CARTS) // min_tasks)
    session.conf.set("spark.sql.shuffle.partitions", str(2 * min_tasks))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stages = collect_job_stage_metrics(session, "daily_sales_anomalies", shop_dir)
    task_counts = [
        stage.numTasks() for stage in stages if stage.shuffleReadRecords() == 2 * CARTS
    ]
    assert min(task_counts) >= min_tasks


def get_executed_join(join_key: str, df, capsys) -> str:
    """Execute ``df`` and return the line of its final plan that joins on ``join_key``."""
    df.toArrow()
    df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    return next(
        line for line in final_plan.splitlines() if f"Join [{join_key}#" in line
    )


def test_cart_join_uses_aggregates_as_build_side(
    session, shop_dir, monkeypatch, capsys
):
    simulate_large_input(session, monkeypatch, 2000)
    assert "BuildLeft" in get_executed_join(
        "cart_id", get_jobs()["late_carts"](session, shop_dir), capsys
    )


def min_order_stage_tasks(stages: list) -> int:
    """Return the minimum task count of stages after cart aggregation reading >= CUSTOMERS rows."""
    agg_stage_id = max(
        stage.stageId() for stage in stages if stage.shuffleReadRecords() == LINE_COUNT
    )
    later_stages = (stage for stage in stages if stage.stageId() > agg_stage_id)
    return min(
        stage.numTasks()
        for stage in later_stages
        if stage.shuffleReadRecords() >= CUSTOMERS
    )


def test_rfm_metrics_use_enough_tasks(session, shop_dir, monkeypatch):
    simulate_large_input(session, monkeypatch, 4000)
    stages = collect_stage_metrics(
        session,
        lambda: customers.compute_rfm_metrics(Shop.in_folder(session, shop_dir)),
    )
    assert min_order_stage_tasks(stages) * 4000 >= LINE_COUNT + CARTS


def test_username_join_shuffles_only_top_customers(session, shop_dir):
    source_shop = Shop.in_folder(session, shop_dir)
    customers_df = session.range(10 * LINE_COUNT).selectExpr(
        "id", "concat('user ', id) AS username"
    )
    shop = Shop.of(
        products=source_shop.products,
        customers=customers_df,
        carts=source_shop.carts,
        cart_items=source_shop.cart_items,
    )
    stages = collect_stage_metrics(
        session, lambda: customers.top_customers_ranked(shop, limit=5)
    )
    assert count_shuffled_rows(stages) < 3 * LINE_COUNT


def test_customer_join_uses_aggregates_as_build_side(
    session, shop_dir, monkeypatch, capsys
):
    simulate_large_input(session, monkeypatch, 2000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    grid_df = get_jobs()["sales_map_grid"](session, shop_dir)
    assert "BuildLeft" in get_executed_join("customer_id", grid_df, capsys)


def test_pair_counting_scales_tasks_with_pair_volume(session, shop_dir, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2000, raising=False)
    stages = collect_job_stage_metrics(session, "products_bought_together", shop_dir)
    pair_stage = max(stages, key=lambda stage: stage.shuffleWriteRecords())
    assert LINE_COUNT < pair_stage.shuffleWriteRecords() <= 2000 * pair_stage.numTasks()


def test_upserted_carts_avoid_sort_merge_for_anti_and_semi_joins(
    session, shop_dir, capsys
):
    shop = Shop.in_folder(session, shop_dir)
    changes_df = shop.carts.filter("id % 3 = 0").selectExpr(
        "*", "array(1L) AS change_order"
    )
    merged_shop = Shop.of(
        carts=merge.upsert(shop.carts, changes_df), cart_items=shop.cart_items
    )
    result_df = sales.join_carts_to_lines(merged_shop)
    assert result_df.toArrow().num_rows == LINE_COUNT
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    sort_merge_joins = [
        line for line in final_plan.splitlines() if "SortMergeJoin" in line
    ]
    assert not [
        line for line in sort_merge_joins if "LeftAnti" in line or "LeftSemi" in line
    ]


def test_incremental_mart_update_prices_duplicate_carts_once(session, shop_dir):
    runs = [utc_datetime(f"2025-01-0{day}") for day in range(2, 6)]
    lines = [
        {"product_id": product_id, "quantity": 1}
        for product_id in range(0, PRODUCTS, 40)
    ]
    feed_rows = [
        (run, run, cart_id, 1, "2024-03-15", lines)
        for run in runs
        for cart_id in range(300)
    ]
    cart_feed_df = create_df(
        session, schemas.CART_FEED, [(n, *row) for n, row in enumerate(feed_rows)]
    )
    product_feed_df = create_df(
        session, schemas.PRODUCT_FEED, [(1, runs[0], runs[0], PRODUCTS)]
    )
    warehouse = working_warehouse(session, shop_dir, *schemas.SHOP_TABLES)
    daily_mart.ensure_daily_mart(warehouse)

    def update_and_read_mart():
        daily_mart.apply_runs(warehouse, product_feed_df, cart_feed_df)
        return warehouse.read(daily_mart.TABLE)

    assert (
        count_shuffled_rows(collect_stage_metrics(session, update_and_read_mart))
        < 2.5 * LINE_COUNT
    )


def count_input_rows(stages: list) -> int:
    return sum(stage.inputRecords() for stage in stages)
