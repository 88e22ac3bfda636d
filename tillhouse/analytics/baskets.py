"""Market basket analysis. A basket is the set of distinct products in an order."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from tillhouse.analytics import sales
from tillhouse.operators import overlap
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.pagerank import group_pagerank
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Shop


def products_bought_together(shop: Shop, min_carts: int = 5) -> DataFrame:
    """Return product pairs found in at least ``min_carts`` baskets, with confidence and lift."""
    memberships_df = overlap.build_memberships(
        sales.get_sold_items(shop), "cart_id", "product_id"
    )
    basket_count = memberships_df.select(count_distinct("group_id")).scalar()
    return (
        overlap.find_overlapping_pairs(memberships_df, min_shared=min_carts)
        .withColumn("baskets", basket_count)
        .selectExpr(
            "item_a AS product_a",
            "item_b AS product_b",
            "shared AS pair_carts",
            "groups_a AS carts_a",
            "groups_b AS carts_b",
            "shared / groups_a AS confidence_ab",
            "shared / groups_b AS confidence_ba",
            "DOUBLE(shared) * baskets / (DOUBLE(groups_a) * groups_b) AS lift",
        )
    )


def frequent_product_sets(
    shop: Shop, min_carts: int = 20, support_denominator: int = 2000
) -> DataFrame:
    """Return frequent itemsets of any size.

    An itemset must appear in at least ``min_carts`` baskets and in at least
    ``1 / support_denominator`` of all baskets.
    """
    itemsets_df = find_frequent_itemsets(
        sales.sales_lines(shop), "cart_id", "product_id", min_carts, support_denominator
    )
    return itemsets_df.selectExpr(
        "array_join(CAST(items AS ARRAY<STRING>), ',') AS product_ids",
        "size(items) AS set_size",
        "support AS cart_count",
    )


def product_centrality(shop: Shop) -> DataFrame:
    """Compute each product's degree and PageRank in the co-purchase graph."""
    memberships_df = overlap.build_memberships(
        sales.get_sold_items(shop), "cart_id", "product_id"
    )
    return (
        overlap.count_co_occurring_items(memberships_df)
        .join(group_pagerank(memberships_df), "item")
        .selectExpr("item AS product_id", "partners AS neighbours", "score")
    )


def similar_products(
    shop: Shop, min_similarity: Fraction = Fraction(2, 5), min_buyers: int = 5
) -> DataFrame:
    """Return all product pairs whose buyer sets have Jaccard similarity >= ``min_similarity``."""
    purchases_df = materialize(
        sales.sales_lines(shop).select("customer_id", "product_id"), "bought"
    )
    memberships_df = overlap.build_memberships(
        purchases_df, "customer_id", "product_id"
    )
    pairs_df = overlap.find_overlapping_pairs(
        memberships_df, min_jaccard=min_similarity, min_groups=min_buyers
    )
    return pairs_df.selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "shared AS shared_buyers",
        "shared / (groups_a + groups_b - shared) AS similarity",
    )
