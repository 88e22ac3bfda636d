"""Repeat purchase prediction."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, datediff, explode, expr, lit, log1p

from tillhouse.analytics import sales
from tillhouse.functions.dates import utc_day
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Shop

# These features are log-transformed for training and scoring.
FEATURES = ("idle_days", "known_days", "past_orders", "recent_orders")


def predict_repeat_purchase(
    shop: Shop, cutoff: date, horizon_days: int = 92
) -> DataFrame:
    """Predict the ``probability`` of an order within the horizon for each buyer before ``cutoff``.

    A logistic regression is trained on the horizon ending at the cutoff, so later orders never
    leak into the model. They only determine ``bought_again``, the label used for evaluation.
    """
    orders = sales.orders(shop).filter(sales.HAS_DATE_AND_CUSTOMER)
    train_cutoff = cutoff - timedelta(days=horizon_days)
    buyers = materialize(
        _build_buyer_features(orders, [train_cutoff, cutoff], horizon_days), "buyers"
    )
    probability = _fit_probability_expr(
        buyers.filter(col("as_of") == train_cutoff), horizon_days
    )
    return buyers.filter(col("as_of") == cutoff).select(
        "customer_id", "past_orders", "bought_again", probability.alias("probability")
    )


def _fit_probability_expr(buyers: DataFrame, horizon_days: int) -> Column:
    """Fit the model and return the probability of ``bought_again`` as a column expression."""
    example_count, positive_count = buyers.selectExpr(
        "count(*)", "count_if(bought_again)"
    ).first()
    if positive_count in (0, example_count):
        # Fitting needs both classes, so fall back to a base rate that decays with idle time.
        base_rate = (positive_count + 1) / (example_count + 2)
        return expr(f"{base_rate}D * {horizon_days} / ({horizon_days} + idle_days)")
    training = buyers.select(
        array_to_vector(array(*map(log1p, FEATURES))).alias("features"),
        col("bought_again").cast("int").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
    # Round the coefficients, since further digits only reflect floating-point summation order.
    terms = (
        f"{weight:.5f} * log1p({name})"
        for weight, name in zip(model.coefficients, FEATURES)
    )
    return expr(f"1 / (1 + exp(-({model.intercept:.5f} + {' + '.join(terms)})))")


def _build_buyer_features(
    orders: DataFrame, as_of_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build each buyer's features and ``bought_again`` label as of the start of each date."""
    orders_with_age = orders.withColumn("as_of", explode(lit(as_of_dates))).withColumn(
        "age", datediff("as_of", utc_day("cart_date"))
    )
    return (
        orders_with_age.groupBy("customer_id", "as_of")
        .agg(
            expr("min(age) FILTER (WHERE age > 0) AS idle_days"),
            expr("max(age) AS known_days"),
            expr("count_if(age > 0) AS past_orders"),
            expr(f"count_if(age BETWEEN 1 AND {horizon_days}) AS recent_orders"),
            expr(f"bool_or(age <= 0 AND -age < {horizon_days}) AS bought_again"),
        )
        .filter("past_orders > 0")
    )
