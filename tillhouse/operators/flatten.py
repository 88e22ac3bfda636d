"""Flatten nested records into rows of the shop's tables.

Each function takes records in the feed schema. ``keep`` names passthrough columns, which come
first in the output. A null struct yields null fields rather than dropping the record.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.dates import parse_timestamp
from tillhouse.functions.numbers import parse_coordinate
from tillhouse.operators import merge


def product_rows(records: DataFrame, *keep: str) -> DataFrame:
    """Flatten each product record into a products row."""
    return records.selectExpr(
        *keep,
        "id",
        "title",
        "price",
        "description",
        "category",
        "image",
        "rating.rate AS rating_rate",
        "rating.count AS rating_count",
    )


def customer_rows(records: DataFrame, *keep: str) -> DataFrame:
    """Flatten each user record into a customers row, parsing its coordinates as numbers."""
    return records.select(
        *keep,
        "id",
        "email",
        "username",
        col("full_name.firstname").alias("first_name"),
        col("full_name.lastname").alias("last_name"),
        "address.city",
        "address.street",
        col("address.number").alias("street_number"),
        "address.zipcode",
        parse_coordinate("address.geolocation.lat").alias("lat"),
        parse_coordinate("address.geolocation.long").alias("lng"),
        "phone",
    )


def cart_rows(records: DataFrame, *keep: str) -> DataFrame:
    """Flatten each cart, even an empty one, into a carts row, parsing its date as a timestamp."""
    return records.select(
        *keep,
        "id",
        col("user_id").alias("customer_id"),
        parse_timestamp("date_text").alias("cart_date"),
    )


def explode_cart_lines(records: DataFrame, *keep: str) -> DataFrame:
    """Explode each product list into one row per line. Duplicate products are preserved."""
    return records.selectExpr(
        *keep, "id AS cart_id", "posexplode(product_list) AS (line_pos, line)"
    ).select(*keep, "cart_id", "line_pos", "line.product_id", "line.quantity")


def build_cart_items(records: DataFrame, *keep: str) -> DataFrame:
    """Build cart_items rows, setting ``inserted_at`` and ``updated_at`` from ``run_at``."""
    return explode_cart_lines(records, *keep, "run_at").selectExpr(
        *keep,
        "cart_id",
        "product_id",
        "quantity",
        "run_at AS inserted_at",
        "run_at AS updated_at",
    )


def build_cart_item_changes(records: DataFrame, *tiebreak_cols: str) -> DataFrame:
    """Build a change set in which each run replaces all lines of the carts it contains."""
    changes = merge.as_changes(records, *tiebreak_cols)
    cart_keys = changes.selectExpr("id AS cart_id", "updated_at", "change_order")
    return merge.build_group_changes(
        cart_keys, build_cart_items(changes, "change_order")
    )
