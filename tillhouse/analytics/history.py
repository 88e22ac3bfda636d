"""History of the prices, customer fields and cart lines that loads overwrite, with revenue impact.

Records are first deduplicated by id and run, so a window partitioned by id holds at most one feed
record per run.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, max_by, timestamp_micros

from tillhouse.analytics import sales
from tillhouse.functions.dates import utc_day, utc_month
from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, money_or_zero, money_sum
from tillhouse.operators import feeds, flatten
from tillhouse.operators.skew import as_lookup
from tillhouse.sources.tables import Shop

TRACKED_CUSTOMER_FIELDS = (
    "email",
    "username",
    "first_name",
    "last_name",
    "city",
    "street",
    "street_number",
    "zipcode",
    "phone",
)

# The stored row has a null run_at, so it sorts before the feed records.
_RUN_WINDOW = "OVER (PARTITION BY id ORDER BY run_at NULLS FIRST)"


def price_history(products: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history, with a new ``version`` for each price change.

    ``valid_from`` is null for the stored price. ``valid_to`` is exclusive, and null for the latest
    version.
    """
    feed_prices = feeds.get_latest_per_run(
        product_feed.select("id", "run_at", "record_id", "price")
    )
    all_prices = products.select("id", "price").unionByName(
        feed_prices, allowMissingColumns=True
    )
    return (
        all_prices.selectExpr("*", f"lag(struct(price)) {_RUN_WINDOW} AS earlier")
        .filter("earlier IS NULL OR NOT earlier.price <=> price")
        .selectExpr(
            "id AS product_id",
            f"row_number() {_RUN_WINDOW} AS version",
            "price",
            "run_at AS valid_from",
            f"lead(run_at) {_RUN_WINDOW} AS valid_to",
        )
    )


def build_price_lists(shop: Shop) -> DataFrame:
    """Collect each product's price history into a ``versions`` array and add ``current_price``."""
    return (
        price_history(shop.products, shop.product_feed)
        .groupBy("product_id")
        .agg(
            expr("sort_array(collect_list(struct(valid_from, price))) AS versions"),
            max_by("price", "version").alias("current_price"),
        )
    )


def customer_change_log(shop: Shop) -> DataFrame:
    """Return one row per customer, run and changed field, with old and new values as strings."""
    records = feeds.get_latest_per_run(shop.user_feed)
    feed_customers = flatten.customer_rows(records, "run_at")
    stored_customers = shop.customers.join(
        shop.user_feed.select("id").distinct(), "id", "left_semi"
    )
    tracked_struct = f"struct({', '.join(TRACKED_CUSTOMER_FIELDS)})"
    stack_args = ", ".join(
        f"'{name}', STRING(earlier.{name}), STRING({name})"
        for name in TRACKED_CUSTOMER_FIELDS
    )
    return (
        stored_customers.unionByName(feed_customers, allowMissingColumns=True)
        .selectExpr("*", f"lag({tracked_struct}) {_RUN_WINDOW} AS earlier")
        .filter("earlier IS NOT NULL")
        .selectExpr(
            "id AS customer_id",
            "run_at",
            f"""stack({len(TRACKED_CUSTOMER_FIELDS)}, {stack_args})
                AS (field_name, old_value, new_value)""",
        )
        .filter("NOT old_value <=> new_value")
    )


def cart_snapshot_diff(shop: Shop) -> DataFrame:
    """Return the products added, removed or changed in each cart between consecutive runs."""
    runs = lit(feeds.collect_runs(shop.cart_feed)).cast("ARRAY<BIGINT>")
    records = feeds.deduplicate_deliveries(
        feeds.drop_null_ids(shop.cart_feed)
    ).withColumn("runs", runs)
    # Emit each record twice: as the new state for its own run and the old state for the next run.
    diff_records = records.selectExpr(
        "*",
        """stack(2, unix_micros(run_at), true,
                    get(runs, INT(array_position(runs, unix_micros(run_at)))), false)
           AS (run, is_new)""",
    ).filter("run > get(runs, 0)")
    change_type = """CASE WHEN bool_and(is_new) THEN 'added'
                          WHEN bool_or(is_new) THEN 'changed' ELSE 'removed' END"""
    return (
        flatten.explode_cart_lines(diff_records, "run", "is_new")
        .filter("product_id IS NOT NULL")
        .groupBy(timestamp_micros("run").alias("run_at"), "cart_id", "product_id")
        .agg(
            expr(change_type).alias("change_type"),
            expr("sum(quantity) FILTER (WHERE NOT is_new) AS old_quantity"),
            expr("sum(quantity) FILTER (WHERE is_new) AS new_quantity"),
        )
        .filter("change_type <> 'changed' OR NOT old_quantity <=> new_quantity")
    )


def revenue_restatement(shop: Shop) -> DataFrame:
    """Compare daily revenue before and after applying the pending product records.

    The difference is broken down into price changes and new products.
    """
    prices = (
        price_history(shop.products, shop.product_feed)
        .groupBy("product_id")
        .agg(
            expr("bool_or(valid_from IS NULL) AS stored"),
            expr("max(price) FILTER (WHERE valid_from IS NULL) AS old_price"),
            max_by("price", "version").alias("new_price"),
        )
    )
    amounts = {
        "old_revenue": "old_price * quantity",
        "new_revenue": "new_price * quantity",
        "new_product_effect": "IF(stored, NULL, new_price * quantity)",
    }
    return (
        sales.join_carts(shop.cart_items, shop)
        .join(as_lookup(prices), "product_id")
        .groupBy(utc_day("cart_date").alias("sales_date"))
        .agg(
            *(
                money_or_zero(expr(f"sum({sql})")).alias(name)
                for name, sql in amounts.items()
            )
        )
        .selectExpr(
            "sales_date",
            "old_revenue",
            "new_revenue",
            f"CAST(new_revenue - old_revenue - new_product_effect AS {MONEY_TOTAL_TYPE}) price_effect",
            "new_product_effect",
        )
    )


def get_latest_feed_lines(cart_feed: DataFrame) -> DataFrame:
    """Return the lines and ``cart_date`` of each cart's latest record, skipping undated carts."""
    carts = flatten.cart_rows(feeds.get_latest_records(cart_feed), "product_list")
    return flatten.explode_cart_lines(carts.filter(sales.HAS_DATE), "cart_date")


def revenue_at_sale_price(shop: Shop) -> DataFrame:
    """Compute daily revenue from the cart feed at both point-in-time and current prices."""
    versions_as_of_sale = (
        "filter(versions, v -> v.valid_from IS NULL OR v.valid_from <= cart_date)"
    )
    return (
        get_latest_feed_lines(shop.cart_feed)
        .join(as_lookup(build_price_lists(shop)), "product_id")
        .selectExpr(
            "*", f"try_element_at({versions_as_of_sale}, -1).price AS sale_price"
        )
        .groupBy(utc_day("cart_date").alias("sales_date"))
        .agg(
            count("*").alias("line_count"),
            expr("count_if(sale_price IS NULL) AS unpriced_lines"),
            money_sum(expr("sale_price * quantity")).alias("sale_revenue"),
            money_sum(expr("current_price * quantity")).alias("current_revenue"),
        )
    )


def refresh_loss_preview(shop: Shop) -> DataFrame:
    """Report monthly orders and revenue that a refresh from the latest snapshot would delete."""
    snapshot_ids = feeds.get_latest_snapshot(shop.cart_feed).selectExpr(
        "id AS cart_id", "true AS listed"
    )
    return (
        sales.orders(shop)
        .join(snapshot_ids.distinct(), "cart_id", "left")
        .groupBy(utc_month("cart_date").alias("sales_month"))
        .agg(
            count("*").alias("orders"),
            expr("count_if(listed IS NULL) AS lost_orders"),
            money_sum("revenue").alias("revenue"),
            money_sum(expr("IF(listed, NULL, revenue)")).alias("lost_revenue"),
        )
    )
