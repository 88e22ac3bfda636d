"""Machine learning jobs for segmentation, recommendation and prediction.

Jobs that predict future sales train only on data before a cutoff, leaving a holdout for evaluation.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    categories,
    elasticity,
    forecast,
    recommendations,
    repeat_purchase,
    segments,
)
from tillhouse.sources.tables import Shop

QUARTER_START = date(2024, 10, 1)
FORECAST_START = date(2024, 12, 4)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by purchasing behaviour."""
    return segments.segment_customers(Shop.in_folder(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = QUARTER_START
) -> DataFrame:
    """Recommend ten previously unpurchased products to each buyer."""
    return recommendations.product_recommendations(
        Shop.in_folder(spark, data_dir), cutoff
    )


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its title and description."""
    return categories.predict_product_category(Shop.in_folder(spark, data_dir).products)


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, cutoff: date = QUARTER_START
) -> DataFrame:
    """Predict each buyer's probability of ordering in the quarter after the cutoff."""
    return repeat_purchase.predict_repeat_purchase(
        Shop.in_folder(spark, data_dir), cutoff
    )


def forecast_category_orders(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual daily orders per category for the four weeks from the cutoff."""
    return forecast.forecast_category_orders(Shop.in_folder(spark, data_dir), cutoff)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per category from the price changes in the feeds."""
    return elasticity.estimate_price_elasticity(Shop.in_folder(spark, data_dir))


def trial_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per category from the pricing trial's feeds."""
    shop = Shop.in_folder(spark, data_dir)
    trial_feeds = {
        name: shop.read(f"trial_{name}") for name in ("product_feed", "cart_feed")
    }
    return elasticity.estimate_price_elasticity(
        Shop.of(products=shop.products, **trial_feeds)
    )
