"""Item-to-item recommendations (Linden, Smith and York, 2003) with a popularity fallback."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    lit,
    when,
    zeroifnull,
)

from tillhouse.analytics import sales
from tillhouse.functions.dates import is_before_day
from tillhouse.operators import overlap
from tillhouse.operators.ordered import with_running_totals, top_n_per_group
from tillhouse.operators.skew import as_lookup, estimate_task_count
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Shop

# Minimum number and share of a product's carts in which a co-purchased product must appear.
MIN_SHARED_CARTS = 3
MIN_AFFINITY = 0.06
# Added to each product's cart count to discount chance co-occurrences with rare products.
SHRINKAGE = 5
# Carts with up to this many other products get full weight; larger ones get proportionally less.
TYPICAL_CART_SIZE = 12
# Affinities are summed as scaled integers so that summation order cannot break a tie.
_SCORE_SCALE = 10**9
# A buyer's candidates are split into one chunk per this many purchased products.
_PURCHASES_PER_CHUNK = 2000


def product_recommendations(shop: Shop, cutoff: date, limit: int = 10) -> DataFrame:
    """Return each buyer's top ``limit`` products, excluding those they bought before ``cutoff``.

    A candidate's score is the share of buyers who bought it plus, for each product the buyer
    purchased, the share of that product's carts containing the candidate. To avoid a cross join
    with the catalogue, candidates are limited to co-purchased products and best sellers.
    """
    lines = sales.join_carts(sales.get_sold_items(shop), shop)
    lines = lines.filter(sales.HAS_DATE_AND_CUSTOMER).filter(
        is_before_day("cart_date", cutoff)
    )
    history = materialize(
        lines.select("cart_id", "customer_id", "product_id"), "history"
    )
    purchases = overlap.build_memberships(
        history, "customer_id", "product_id"
    ).selectExpr("group_id AS customer_id", "item AS product_id", "group_size AS owns")
    customers = materialize(
        purchases.select("customer_id", "owns").distinct(), "customers"
    )
    popularity = _compute_popularity(purchases)

    # A sort-merge join orders rows by product, so repeated offers compress well in the shuffle.
    candidates = purchases.join(
        _build_candidates(history, popularity).hint("merge"), "product_id"
    )
    offer_batches = f"IF(owns <= {_PURCHASES_PER_CHUNK}, array(offers), transform(offers, one -> array(one)))"
    salt = f"pmod(xxhash64(offers[0].product_id), ceil(owns / {_PURCHASES_PER_CHUNK})) AS piece"
    score = f"points / {_SCORE_SCALE} + buyers / {customers.count()} AS score"
    scored = (
        candidates.drop("product_id")
        .unionByName(_get_popular_candidates(purchases, customers, popularity, limit))
        .selectExpr("customer_id", "owns", f"explode({offer_batches}) AS offers")
        .selectExpr("customer_id", salt, "offers")
        .repartition(
            estimate_task_count(customers, f"4 * owns + {2 * limit}"),
            "customer_id",
            "piece",
        )
        .selectExpr("customer_id", "piece", "inline(offers)")
        .groupBy("customer_id", "piece", "product_id")
        .agg(
            F.sum("points").alias("points"),
            F.max("buyers").alias("buyers"),
            expr("bool_or(points IS NULL) AS owned"),
        )
        .filter("NOT owned")
        .selectExpr("customer_id", "product_id", score)
    )
    top_products = top_n_per_group(
        scored, ["customer_id"], [desc("score"), "product_id"], limit
    )
    return top_products.select("customer_id", "place", "product_id", "score")


def _compute_popularity(purchases: DataFrame) -> DataFrame:
    """Count each product's ``buyers`` and assign a ``rank`` by descending count."""
    counts = purchases.groupBy("product_id").count()
    ranked = with_running_totals(
        counts, [], [desc("count"), "product_id"], products="1"
    )
    return materialize(
        ranked.selectExpr("product_id", "running_products AS rank", "count AS buyers"),
        "popularity",
    )


def _build_candidates(history: DataFrame, popularity: DataFrame) -> DataFrame:
    """Collect each product's co-purchased products into an ``offers`` array.

    The product itself is included with null ``points`` to mark it as already purchased.
    """
    co_purchases = (
        _find_co_purchased_products(history)
        .join(popularity.selectExpr("product_id AS companion", "buyers"), "companion")
        .selectExpr(
            "product_id",
            "companion",
            "buyers",
            f"floor(affinity * {_SCORE_SCALE}) AS points",
        )
    )
    self_pairs = popularity.selectExpr("product_id", "product_id AS companion")
    by_product = co_purchases.unionByName(self_pairs, allowMissingColumns=True).groupBy(
        "product_id"
    )
    offers = expr(
        "collect_list(struct(companion AS product_id, buyers, points)) AS offers"
    )
    return materialize(by_product.agg(offers), "offers")


def _get_popular_candidates(
    purchases: DataFrame, customers: DataFrame, popularity: DataFrame, limit: int
) -> DataFrame:
    """Return enough popular products per buyer to include ``limit`` they have not purchased.

    The ranking is split into pages of size ``limit``. Each buyer gets the first page and every page
    following one that contains a purchase. No buyer needs ranks beyond their product count plus one
    page, so all but the largest buyers join only to a fixed-size prefix of the ranking.
    """

    def get_candidate_pages(
        buyer_filter: str, ranking: DataFrame, join_hint: Callable
    ) -> DataFrame:
        next_pages = (
            purchases.filter(buyer_filter)
            .join(join_hint(ranking), "product_id")
            .filter(f"rank < owns + {limit}")
            .selectExpr("customer_id", "owns", f"(rank - 1) DIV {limit} + 1 AS page")
            .distinct()
        )
        pages = ranking.groupBy(expr(f"(rank - 1) DIV {limit} AS page")).agg(
            expr("collect_list(struct(product_id, buyers, 0L AS points)) AS offers")
        )
        first_pages = customers.filter(buyer_filter).selectExpr("*", "0L AS page")
        return (
            next_pages.unionByName(first_pages)
            .join(join_hint(pages), "page")
            .drop("page")
        )

    top_products = popularity.filter(f"rank <= {_PURCHASES_PER_CHUNK + limit}")
    is_small_buyer = f"owns <= {_PURCHASES_PER_CHUNK}"
    large_buyer_pages = get_candidate_pages(
        f"NOT {is_small_buyer}", popularity, as_lookup
    )
    return get_candidate_pages(is_small_buyer, top_products, broadcast).unionByName(
        large_buyer_pages
    )


def _find_co_purchased_products(history: DataFrame) -> DataFrame:
    """Find co-purchased products, at most ``TYPICAL_CART_SIZE / MIN_AFFINITY`` per product.

    A *bulk* cart has a weight below ``MIN_AFFINITY``, so bulk carts alone can never qualify a pair.
    They are excluded from pair generation and only looked up for pairs that can still qualify.
    """
    other_item_count = "greatest(group_size - 1, 1)"
    cart_weight = expr(
        f"least({_SCORE_SCALE}, {_SCORE_SCALE * TYPICAL_CART_SIZE} DIV {other_item_count})"
    )
    cart_items = overlap.build_memberships(history, "cart_id", "product_id").withColumn(
        "points", cart_weight
    )
    is_bulk = col("points") < MIN_AFFINITY * _SCORE_SCALE
    product_stats = cart_items.groupBy("item").agg(
        (count("*") + SHRINKAGE).alias("carts"),
        F.sum(when(is_bulk, col("points")).otherwise(0)).alias("bulk_points"),
    )
    product_stats = materialize(product_stats, "products")
    threshold = (
        greatest(lit(MIN_SHARED_CARTS), col("carts") * MIN_AFFINITY) * _SCORE_SCALE
    )
    # Most pairs fall below the lowest threshold of any product and are pruned right after aggregation.
    min_threshold = (
        product_stats.select(F.min(floor(threshold) - col("bulk_points"))).first()[0]
        or 0
    )
    symmetric_pairs = "stack(2, item_a, item_b, item_b, item_a) AS (item, companion)"
    regular_items = cart_items.filter(~is_bulk)
    bulk_items = cart_items.filter(is_bulk)
    candidates = materialize(
        overlap.generate_item_pairs(regular_items.filter("group_size > 1"))
        .groupBy("item_a", "item_b")
        .agg(F.sum(cart_weight).alias("met"))
        .filter(col("met") >= min_threshold)
        .selectExpr(symmetric_pairs, "met")
        .join(product_stats, "item")
        .filter(col("met") + col("bulk_points") >= threshold),
        "companions",
    )
    bulk_support = (
        candidates.join(bulk_items, "item")
        .join(
            bulk_items.selectExpr("group_id", "item AS companion"),
            ["group_id", "companion"],
            "semi",
        )
        .groupBy("item", "companion")
        .agg(F.sum("points").alias("found"))
    )
    return (
        candidates.join(bulk_support, ["item", "companion"], "left")
        .withColumn("shared", col("met") + zeroifnull("found"))
        .filter(col("shared") >= threshold)
        .selectExpr(
            "item AS product_id",
            "companion",
            f"shared / carts / {_SCORE_SCALE} AS affinity",
        )
    )
