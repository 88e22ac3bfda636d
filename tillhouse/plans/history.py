"""Jobs that report the data that pending runs overwrite, restate or delete."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import history
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Shop


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return each product's prices with their validity periods."""
    shop = Shop.in_folder(spark, data_dir)
    return materialize(
        history.price_history(shop.products, shop.product_feed), "price-history"
    )


def customer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customer fields that each run updates or clears."""
    return history.customer_change_log(Shop.in_folder(spark, data_dir))


def cart_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cart lines that differ between consecutive runs."""
    return history.cart_snapshot_diff(Shop.in_folder(spark, data_dir))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how applying the product feed would change historical daily revenue."""
    return history.revenue_restatement(Shop.in_folder(spark, data_dir))


def revenue_at_sale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cart feed's daily revenue at point-in-time and current prices."""
    return history.revenue_at_sale_price(Shop.in_folder(spark, data_dir))


def refresh_loss_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the monthly sales that would be lost by replacing the cart lines."""
    return history.refresh_loss_preview(Shop.in_folder(spark, data_dir))
