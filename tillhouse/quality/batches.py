"""Per-run load counts and detection of records that are no longer in the feeds."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, count, explode, expr, lit

from tillhouse import schemas
from tillhouse.operators import feeds
from tillhouse.sources.tables import Shop

FEED_BY_RESOURCE = {
    "products": "product_feed",
    "users": "user_feed",
    "carts": "cart_feed",
}
FEED_BY_TABLE = {
    "products": "product_feed",
    "customers": "user_feed",
    "carts": "cart_feed",
}


def _union_with_label(
    shop: Shop, sources: dict[str, str], label: str, *columns: str
) -> DataFrame:
    """Union ``columns`` across tables, labelling each row with its table's key in ``sources``."""
    labelled_dfs = (
        shop.read(name).selectExpr(f"'{key}' AS {label}", *columns)
        for key, name in sources.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def compute_load_counts(shop: Shop) -> DataFrame:
    """Count rejected, superseded, inserted and updated rows per run and table."""
    records = _union_with_label(
        shop, FEED_BY_TABLE, "table_name", "run_at", "id", "record_id"
    ).distinct()
    tables = {table: table for table in FEED_BY_TABLE}
    existing_ids = _union_with_label(shop, tables, "table_name", "id", "true AS stored")
    is_new = (
        "stored IS NULL AND run_at = min(run_at) OVER (PARTITION BY table_name, id)"
    )
    counts_by_key = (
        records.groupBy("table_name", "id", "run_at")
        .agg(count("*").alias("batch_rows"))
        .join(existing_ids, ["table_name", "id"], "left")
        .selectExpr(
            "run_at",
            "table_name",
            "batch_rows",
            "IF(id IS NULL, batch_rows, 0) AS rejected",
            "IF(id IS NULL, 0, batch_rows - 1) AS superseded",
            f"IF(id IS NOT NULL AND {is_new}, 1, 0) AS inserted",
        )
    )
    cart_sizes = shop.cart_feed.selectExpr(
        "record_id",
        "run_at",
        "id",
        "coalesce(array_size(product_list), 0) AS batch_rows",
    )
    cart_item_counts = feeds.deduplicate_deliveries(cart_sizes).selectExpr(
        "run_at",
        "'cart_items' AS table_name",
        "batch_rows",
        "IF(id IS NULL, batch_rows, 0) AS rejected",
        "0 AS superseded",
        "IF(id IS NULL, 0, batch_rows) AS inserted",
    )
    metrics = ("batch_rows", "rejected", "superseded", "inserted")
    run_totals = (
        counts_by_key.unionByName(cart_item_counts)
        .groupBy("run_at", col("table_name").alias("counted"))
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    return (
        run_totals.withColumn("table_name", explode(lit(list(schemas.SHOP_TABLES))))
        .groupBy("run_at", "table_name")
        .agg(
            *(
                expr(f"sum(IF(counted = table_name, {name}, 0)) AS {name}")
                for name in metrics
            )
        )
        .selectExpr("*", "batch_rows - rejected - superseded - inserted AS updated")
    )


def find_delisted_records(shop: Shop) -> DataFrame:
    """Find ids that appear in an earlier run of a feed but are missing from its latest run."""
    records = _union_with_label(shop, FEED_BY_RESOURCE, "resource", "id", "run_at")
    # Small enough to broadcast: three rows, each with one array element per run.
    feed_runs = records.groupBy("resource").agg(collect_set("run_at").alias("runs"))
    return (
        feeds.drop_null_ids(records)
        .distinct()
        .groupBy("resource", "id")
        .agg(
            F.min("run_at").alias("first_run_at"),
            F.max("run_at").alias("last_run_at"),
            count("*").alias("runs_listed"),
        )
        .join(broadcast(feed_runs), "resource")
        .selectExpr(
            "* EXCEPT (runs)",
            "BIGINT(size(filter(runs, run -> run > last_run_at))) AS runs_missed",
        )
        .filter("runs_missed > 0")
    )
