"""Incremental maintenance of the daily sales mart.

The table stores additive sums that are updated with deltas. Each sum has a matching count of
contributing lines, because a sum over no values must be null rather than zero.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, expr, lit, unix_micros

from tillhouse import schemas
from tillhouse.analytics import sales
from tillhouse.analytics.history import price_history
from tillhouse.functions.dates import utc_day
from tillhouse.functions.numbers import money_sum
from tillhouse.loads.from_feeds import feed_changes
from tillhouse.operators import feeds, flatten, merge
from tillhouse.operators.feeds import AFTER_ALL_RUNS, BEFORE_ALL_RUNS
from tillhouse.operators.pruning import prune_by_key_ranges
from tillhouse.operators.skew import as_lookup
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Shop
from tillhouse.sources.warehouse import Edits, StoredTable, Warehouse

TABLE = "daily_sales"
TOTALS_SCHEMA = (
    "sales_date DATE, orders BIGINT, units_sold BIGINT, revenue DECIMAL(33,2), "
    "unit_lines BIGINT, revenue_lines BIGINT"
)
_LINE_METRICS = ("units_sold", "revenue", "unit_lines", "revenue_lines")
_APPLIED_RECORDS_TABLE = "daily_sales_records"


def line_aggregates() -> list[Column]:
    """Return the aggregates over sales lines for every mart metric except ``orders``."""
    return [
        F.sum("quantity").alias("units_sold"),
        money_sum("line_revenue").alias("revenue"),
        count("quantity").alias("unit_lines"),
        count("line_revenue").alias("revenue_lines"),
    ]


def sum_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Sum the metrics by ``sales_date`` and any additional ``keys``."""
    count_cols = ("orders", "units_sold", "unit_lines", "revenue_lines")
    return totals.groupBy("sales_date", *keys).agg(
        money_sum("revenue").alias("revenue"),
        *(F.sum(name).alias(name) for name in count_cols),
    )


def negate_totals(totals: DataFrame) -> DataFrame:
    """Negate each metric to produce deltas that reverse ``totals``."""
    negated = (f"-{name} AS {name}" for name in ("orders", *_LINE_METRICS))
    return totals.selectExpr("sales_date", *negated)


def apply_deltas(mart: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add ``deltas`` to the mart and drop days with no remaining orders."""
    return sum_totals(mart.unionByName(deltas.select(*mart.columns))).filter(
        "orders > 0"
    )


def to_dashboard_view(mart: DataFrame) -> DataFrame:
    """Select the dashboard columns, with null for sums that have no contributing lines."""
    return mart.selectExpr(
        "sales_date",
        "orders",
        "IF(unit_lines > 0, units_sold, NULL) AS units_sold",
        "IF(revenue_lines > 0, revenue, NULL) AS revenue",
    )


def ensure_daily_mart(warehouse: Warehouse) -> None:
    """Fully rebuild the mart if it is missing or another job has since written its inputs."""
    input_version = max(
        warehouse.tables[name].version for name in ("products", "carts", "cart_items")
    )
    if TABLE in warehouse.tables and warehouse.tables[TABLE].version >= input_version:
        return
    shop = Shop(warehouse.read)
    cart_totals = sales.aggregate_by_cart(shop, *line_aggregates()).withColumns(
        {"sales_date": utc_day("cart_date"), "orders": lit(1)}
    )
    warehouse.declare(TABLE, StoredTable(TOTALS_SCHEMA))
    warehouse.commit(Edits(replace={TABLE: sum_totals(cart_totals)}))


def apply_runs(
    warehouse: Warehouse, product_feed: DataFrame, cart_feed: DataFrame
) -> None:
    """Merge new records into products, carts and cart_items, committing each run with the mart.

    Each commit logs its applied records, so replayed, late or out-of-order records give the same
    tables as a single call with all of them. Deltas for all runs are computed in a single pass
    over the stored lines.
    """
    ensure_daily_mart(warehouse)
    unapplied = _get_unapplied_records(
        warehouse, products=product_feed, carts=cart_feed
    )
    by_run = unapplied.groupBy("feed", unix_micros("run_at").alias("run"))
    pending_runs = by_run.agg(bool_or("is_newest").alias("has_effect")).collect()
    if not pending_runs:
        return

    def get_effective_keys(feed_name: str) -> DataFrame:
        return unapplied.filter(f"feed = '{feed_name}' AND is_newest").select(
            "id", "run_at", "record_id"
        )

    def stage(table: str, df: DataFrame, timestamp_col: str = "updated_at") -> str:
        return warehouse.write(
            table, df.withColumn("run", unix_micros(timestamp_col)), ["run"]
        )

    products = product_feed.join(
        get_effective_keys("products"), "record_id", "left_semi"
    )
    # Select the latest records by key alone to avoid shuffling their product lists twice.
    latest_keys = feeds.get_latest_per_run(get_effective_keys("carts"))
    cart_records = feeds.deduplicate_deliveries(
        cart_feed.join(latest_keys, "record_id", "left_semi")
    )
    carts = flatten.cart_rows(cart_records, "run_at", "record_id", "product_list")
    carts = materialize(carts, "carts")
    backdated = materialize(
        _build_backdated_changes(warehouse.read("carts"), unapplied), "backdated"
    )
    customer_col = schemas.get_customer_column(backdated.columns)
    headers = carts.drop("product_list").withColumnRenamed("customer_id", customer_col)
    headers = merge.as_changes(headers, "record_id")
    headers = headers.unionByName(backdated, allowMissingColumns=True)
    lines = flatten.build_cart_item_changes(carts, "record_id")
    staged = run_concurrently(
        warehouse.spark,
        {
            TABLE: partial(_compute_deltas, Shop(warehouse.read), products, carts),
            _APPLIED_RECORDS_TABLE: partial(
                stage, _APPLIED_RECORDS_TABLE, unapplied, "run_at"
            ),
            "products": partial(
                stage, "products", feed_changes(products, flatten.product_rows)
            ),
            "carts": partial(stage, "carts", headers, "run_at"),
            "cart_items": partial(stage, "cart_items", lines),
        },
    )
    changed_runs = {(feed, run) for feed, run, has_effect in pending_runs if has_effect}
    changed_runs |= {
        ("cart_items", run) for feed, run in changed_runs if feed == "carts"
    }
    changed_runs |= {("carts", run) for run in feeds.collect_runs(backdated)}
    for run in sorted({row.run for row in pending_runs}):
        mart = apply_deltas(warehouse.read(TABLE), staged[TABLE].filter(f"run = {run}"))
        merge_paths = {
            table: f"{staged[table]}/run={run}"
            for table, table_run in changed_runs
            if table_run == run
        }
        append_paths = {
            _APPLIED_RECORDS_TABLE: f"{staged[_APPLIED_RECORDS_TABLE]}/run={run}"
        }
        warehouse.commit(
            Edits(replace={TABLE: mart}, append=append_paths, merge=merge_paths)
        )
    if to_compact := [
        name for name in staged if warehouse.tables[name].is_due_for_compaction
    ]:
        # Include the mart in the commit, or it would look older than its inputs and be rebuilt.
        warehouse.commit(
            Edits(replace={name: warehouse.read(name) for name in (*to_compact, TABLE)})
        )


def _get_unapplied_records(warehouse: Warehouse, **named_feeds: DataFrame) -> DataFrame:
    """Return the keys of feed records that have not been applied yet.

    ``is_newest`` flags records later than every applied record for the same id. ``adds`` flags ids
    missing from the target table. ``first_run_at`` is the id's earliest applied run, set only if
    an applied record inserted that id.
    """
    schema = "feed STRING, record_id BIGINT, id BIGINT, run_at TIMESTAMP, adds BOOLEAN"
    warehouse.declare(_APPLIED_RECORDS_TABLE, StoredTable(schema))
    applied = warehouse.read(_APPLIED_RECORDS_TABLE)
    incoming = (
        feeds.drop_null_ids(feed)
        .join(warehouse.read(name).selectExpr("id", "true AS stored"), "id", "left")
        .selectExpr(
            f"'{name}' AS feed", "record_id", "id", "run_at", "stored IS NULL AS adds"
        )
        for name, feed in named_feeds.items()
    )
    incoming = reduce(DataFrame.unionByName, incoming).distinct()
    applied = applied.join(
        as_lookup(incoming.select("feed", "id").distinct()), ["feed", "id"], "semi"
    )
    applied_bounds = applied.groupBy("feed", "id").agg(
        expr("IF(bool_or(adds), min(run_at), NULL) AS first_run_at"),
        expr("max(struct(run_at, record_id)) AS last"),
    )
    is_newest = expr("last IS NULL OR struct(run_at, record_id) > last")
    unapplied = incoming.join(applied, ["feed", "record_id"], "left_anti")
    unapplied = unapplied.join(
        as_lookup(applied_bounds), ["feed", "id"], "left"
    ).withColumn("is_newest", is_newest)
    return materialize(unapplied.drop("last"), "records")


def _build_backdated_changes(carts: DataFrame, unapplied: DataFrame) -> DataFrame:
    """Build changes that only backdate ``inserted_at`` for carts whose first record arrived late."""
    late_records = unapplied.filter("feed = 'carts' AND run_at < first_run_at")
    carts = prune_by_key_ranges(carts, late_records, "id")
    late_records = late_records.selectExpr(
        "id", "run_at", "first_run_at AS inserted_at"
    ).distinct()
    return carts.join(late_records, ["id", "inserted_at"]).withColumns(
        {"inserted_at": col("run_at"), "change_order": array(lit(BEFORE_ALL_RUNS))}
    )


def _compute_deltas(
    stored: Shop, product_records: DataFrame, carts: DataFrame
) -> DataFrame:
    """Compute and materialize the mart deltas per run and sales date.

    A priced line is valid from the run that introduces the line or its price (``starts``) to the
    run that replaces either (``ends``), so the first run adds it and the second retracts it.
    A cart version counts as an order from its earliest line's start until it is replaced. Lines
    with a null ``cart_id`` belong to carts that count as orders across all runs.
    """
    prices = price_history(stored.products, product_records).selectExpr(
        "product_id",
        "version",
        "price",
        f"coalesce(unix_micros(valid_from), {BEFORE_ALL_RUNS}L) AS price_from",
        f"coalesce(unix_micros(valid_to), {AFTER_ALL_RUNS}L) AS price_to",
    )
    prices = materialize(prices, "prices")
    incoming_lines = _get_incoming_lines(carts)
    affected_lines = _get_affected_lines(
        stored, prices.filter(f"price_from > {BEFORE_ALL_RUNS}L"), carts
    )
    priced_lines = (
        incoming_lines.unionByName(affected_lines)
        .join(prices, "product_id")
        .selectExpr(
            "*",
            "greatest(cart_from, price_from) starts",
            "least(cart_to, price_to) ends",
        )
        .filter("starts < ends")
    )
    # Emit two rows per line: one for its metrics and one for the order count. Only the second has
    # a cart_id, so each task can pre-aggregate the metrics by day before the shuffle.
    stack_expr = """stack(2,
        starts, NULL,    ends,    units_sold, unit_lines,
        NULL,   cart_id, cart_to, NULL,       0L
    ) AS (line_from, cart_id, ends, units_sold, unit_lines)"""
    intervals = (
        priced_lines.selectExpr("sales_date", "starts", "price", stack_expr)
        .groupBy("sales_date", "line_from", "cart_id", "ends")
        .agg(
            F.min("starts").alias("starts"),
            expr("IF(cart_id IS NULL, 0, 1) AS orders"),
            F.sum("units_sold").alias("units_sold"),
            money_sum(expr("price * units_sold")).alias("revenue"),
            F.sum("unit_lines").alias("unit_lines"),
            expr("sum(IF(price IS NULL, 0, unit_lines)) AS revenue_lines"),
        )
    )
    events = intervals.selectExpr("*", "stack(2, starts, 1, ends, -1) AS (run, sign)")
    signed_metrics = (f"sign * {name} AS {name}" for name in ("orders", *_LINE_METRICS))
    run_events = events.filter(f"run > {BEFORE_ALL_RUNS}L AND run < {AFTER_ALL_RUNS}L")
    deltas = sum_totals(
        run_events.selectExpr("sales_date", "run", *signed_metrics), "run"
    )
    return materialize(deltas, "corrections")


def _get_incoming_lines(carts: DataFrame) -> DataFrame:
    """Return the lines of incoming carts, each valid from ``cart_from`` until ``cart_to``.

    A run that leaves a cart's sales date and lines unchanged does not create a new version.
    """
    run = "unix_micros(run_at)"
    window = "OVER (PARTITION BY id ORDER BY run_at)"
    unchanged_checks = (
        f"{name} <=> lag({name}) {window}" for name in ("sales_date", "product_list")
    )
    versions = (
        carts.withColumn("sales_date", utc_day("cart_date"))
        .selectExpr("*", f"{' AND '.join(unchanged_checks)} AS unchanged")
        .filter("NOT unchanged")
        .selectExpr(
            "*",
            f"{run} AS cart_from",
            f"lead({run}, 1, {AFTER_ALL_RUNS}L) {window} AS cart_to",
        )
    )
    return flatten.explode_cart_lines(
        versions, "sales_date", "cart_from", "cart_to"
    ).selectExpr(
        "* EXCEPT (line_pos, quantity)",
        "quantity AS units_sold",
        "IF(quantity IS NULL, 0, 1) AS unit_lines",
    )


def _get_affected_lines(
    stored: Shop, new_prices: DataFrame, carts: DataFrame
) -> DataFrame:
    """Return the stored lines affected by the runs, with the same columns as the incoming lines.

    A cart that is replaced or references a newly inserted product may stop or start counting as an
    order, so all its lines are needed. Other carts contribute only their repriced lines,
    aggregated by product and day.
    """
    new_products = new_prices.filter("version = 1")
    orphan_lines = prune_by_key_ranges(
        stored.cart_items, new_products, "product_id"
    ).join(new_products, "product_id", "semi")
    carts_to_recompute = (
        orphan_lines.selectExpr("cart_id AS whole_cart", f"{AFTER_ALL_RUNS}L AS run")
        .unionByName(carts.selectExpr("id AS whole_cart", "unix_micros(run_at) AS run"))
        .groupBy("whole_cart")
        .agg(F.min("run").alias("replaced_by"))
    )
    dated_carts = stored.carts.select("id", utc_day("cart_date").alias("sales_date"))
    flagged_carts = dated_carts.join(
        carts_to_recompute, expr("id = whole_cart"), "left"
    )
    latest_prices = new_prices.filter(f"price_to = {AFTER_ALL_RUNS}L")
    repriced = latest_prices.selectExpr("product_id", "true AS repriced")
    return (
        stored.cart_items.join(as_lookup(flagged_carts), expr("id = cart_id"))
        .join(repriced, "product_id", "left")
        .filter("repriced OR whole_cart IS NOT NULL")
        .groupBy(
            col("whole_cart").alias("cart_id"),
            expr(f"coalesce(replaced_by, {AFTER_ALL_RUNS}L) AS cart_to"),
            "sales_date",
            "product_id",
        )
        .agg(
            F.sum("quantity").alias("units_sold"), count("quantity").alias("unit_lines")
        )
        .withColumn("cart_from", lit(BEFORE_ALL_RUNS))
    )
