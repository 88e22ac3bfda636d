"""Price elasticity of demand.

Per category, a Poisson regression models a product's units sold between two runs on its log price,
with product and period fixed effects. Only price changes relative to the category's other products
contribute, so neither a busy day nor the extra traffic from a promotion confounds the estimate.
If all prices in a category move together, the shop's constant-price products serve as the control
group instead. Without any such products, the price effect is not identifiable separately from the
period effects.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr, lit, posexplode, unix_micros

from tillhouse.analytics.history import get_latest_feed_lines, build_price_lists
from tillhouse.loads.from_feeds import upserted_products
from tillhouse.operators import feeds
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Shop

# Weak zero-mean priors keep the estimates finite when all sales occur at one price or in one period.
PRIOR_STD = 3.0
_PERIOD_PRIOR_STD = 100.0
# The fit converges when the expected log-likelihood gain is within this, and fails after MAX_STEPS.
TOLERANCE = 1e-3
MAX_STEPS = 100

_COUNTS_SCHEMA = "products BIGINT, observations BIGINT, units BIGINT"
_TERMS_SCHEMA = (
    f"category STRING, {_COUNTS_SCHEMA}, estimate ARRAY<DOUBLE>, moments ARRAY<DOUBLE>"
)
_FIT_SCHEMA = f"category STRING, {_COUNTS_SCHEMA}, estimate ARRAY<DOUBLE>, std_error DOUBLE, gain DOUBLE"


def estimate_price_elasticity(shop: Shop) -> DataFrame:
    """Estimate the percent change in units per 1% price rise for each normalized category with sales.

    ``products``, ``observations`` and ``units`` count the repriced products, their periods and
    their sales. ``std_error`` is robust to overdispersion and never below the Poisson standard
    error. ``compared_with`` names the control group, 'category' or 'shop'. Both it and the estimate
    are null if neither group identifies the effect.
    """
    panel = materialize(_build_panel(shop), "panel")
    result = _fit(panel).withColumn("compared_with", lit("category"))
    unidentified = result.where("products > 0 AND std_error IS NULL").select("category")
    if not unidentified.isEmpty():
        constant_price = panel.where(
            "array_min(prices) = array_max(prices) AND array_min(prices) > 0"
        )
        totals = (
            constant_price.select(posexplode("units"))
            .groupBy("pos")
            .sum("col")
            .collect()
        )
        units = lit([total for _, total in sorted(totals)]).cast("ARRAY<BIGINT>")
        control = unidentified.select("category", lit([1.0] * len(totals)), units)
        if totals:
            refit = _fit(panel.join(unidentified, "category").union(control))
            refit = refit.withColumn("compared_with", lit("shop"))
            result = result.join(unidentified, "category", "left_anti").unionByName(
                refit
            )
    return result.selectExpr(
        "nullif(category, '') AS category",
        "products",
        "observations",
        "units",
        "IF(std_error IS NULL, NULL, estimate[0]) AS elasticity",
        "std_error",
        "IF(std_error IS NULL, NULL, compared_with) AS compared_with",
    )


def _build_panel(shop: Shop) -> DataFrame:
    """Build ``prices`` and ``units`` arrays per sold product, with one entry per period with sales.

    A period is the interval between two runs. Both entries are 0 where the product had no valid
    price. Array length grows with the number of periods, not with data volume.
    """
    period_starts = [feeds.BEFORE_ALL_RUNS, *feeds.collect_runs(shop.product_feed)]
    period_starts = lit(period_starts).cast("ARRAY<BIGINT>")
    period = array_max(
        F.filter(period_starts, lambda start: start <= unix_micros("cart_date"))
    )
    period_sales = (
        get_latest_feed_lines(shop.cart_feed)
        .where("quantity > 0")
        .groupBy("product_id", period.alias("period"))
        .agg(F.sum("quantity").alias("units"))
    )
    period_sales = materialize(period_sales, "sold")
    active_periods = sorted(
        start for (start,) in period_sales.select("period").distinct().collect()
    )
    units_by_period = expr(
        "map_from_entries(collect_list(struct(period, units))) AS sold"
    )
    categories = upserted_products(
        shop.products.select("id", "category"), shop.product_feed
    )
    versions_as_of = "filter(versions, v -> v.valid_from IS NULL OR unix_micros(v.valid_from) <= start)"
    price = f"greatest(DOUBLE(try_element_at({versions_as_of}, -1).price), 0)"
    return (
        period_sales.groupBy("product_id")
        .agg(units_by_period)
        .join(build_price_lists(shop), "product_id")
        .join(categories, expr("id = product_id"))
        .withColumn("starts", lit(active_periods).cast("ARRAY<BIGINT>"))
        .withColumn("prices", expr(f"transform(starts, start -> {price})"))
        .selectExpr(
            "lower(trim(ifnull(category, ''))) AS category",
            "prices",
            "zip_with(starts, prices, (start, p) -> IF(p > 0, nvl(sold[start], 0), 0)) AS units",
        )
        .where("array_max(units) > 0")
    )


def _fit(panel: DataFrame) -> DataFrame:
    """Fit each category's conditional Poisson model with Newton's method.

    Conditioning on each product's total units eliminates its fixed effect. ``estimate`` holds the
    elasticity followed by the period effects. Each task pre-aggregates its own products' terms, so
    a category may be of any size.
    """

    def compute_terms(products: pd.DataFrame) -> tuple:
        prices = np.stack(products["prices"])
        units = np.stack(products["units"])
        estimate = products["estimate"].iloc[0]
        has_price = prices > 0
        log_prices = np.log(
            np.where(has_price, prices / prices.max(axis=1, keepdims=True), 1)
        )
        shares = has_price * np.exp(estimate[0] * log_prices + estimate[1:])
        shares /= shares.sum(axis=1, keepdims=True)
        expected = shares * units.sum(axis=1, keepdims=True)
        centred = log_prices - (shares * log_prices).sum(axis=1, keepdims=True)
        gradients = np.column_stack([(units * centred).sum(axis=1), units - expected])
        information = np.diag(
            np.append((expected * centred**2).sum(), expected.sum(axis=0))
        )
        information[0, 1:] = information[1:, 0] = (expected * centred).sum(axis=0)
        information[1:, 1:] -= expected.T @ shares
        moments = np.vstack(
            [gradients.sum(axis=0), information, gradients.T @ gradients]
        ).ravel()
        is_repriced = log_prices.any(axis=1)
        counts = (
            is_repriced.sum(),
            has_price[is_repriced].sum(),
            units[is_repriced].sum(),
        )
        return products["category"].iloc[0], *counts, estimate, moments

    def sum_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            yield pd.DataFrame(
                compute_terms(products) for _, products in batch.groupby("category")
            )

    def apply_newton_step(partials: pd.DataFrame) -> pd.DataFrame:
        estimate = partials["estimate"].iloc[0]
        moments = partials["moments"].sum().reshape(-1, len(estimate))
        information, gradient_cov = np.split(moments[1:], 2)
        prior_precision = (
            np.append(PRIOR_STD, np.full(len(estimate) - 1, _PERIOD_PRIOR_STD)) ** -2
        )
        gradient = moments[0] - prior_precision * estimate
        cov = np.linalg.inv(information + np.diag(prior_precision))
        step = cov @ gradient
        cross_terms = information[0, 1:]
        explained_by_periods = (
            cross_terms
            @ np.linalg.lstsq(information[1:, 1:], cross_terms, rcond=1e-10)[0]
        )
        is_identified = partials[
            "products"
        ].any() and explained_by_periods < information[0, 0] * (1 - 1e-3)
        std_error = (
            max(cov[0, 0], cov[0] @ gradient_cov @ cov[0]) ** 0.5
            if is_identified
            else None
        )
        counts = partials[["products", "observations", "units"]].sum()
        estimate = estimate + step / max(1, np.abs(step).max() / 2)
        return pd.DataFrame(
            [
                (
                    partials["category"].iloc[0],
                    *counts,
                    estimate,
                    std_error,
                    gradient @ step,
                )
            ]
        )

    fit = (
        panel.select("category", posexplode("units"))
        .groupBy("category", "pos")
        .agg(expr("ln(sum(col) + 1e-4D) AS level"))
        .groupBy("category")
        .agg(
            expr(
                "array(0D) || sort_array(collect_list(struct(pos, level))).level AS estimate"
            )
        )
    )
    fit = materialize(fit, "fit")
    for _ in range(MAX_STEPS):
        partials = panel.join(fit.select("category", "estimate"), "category")
        partials = partials.mapInPandas(sum_terms, _TERMS_SCHEMA)
        fit = materialize(
            partials.groupBy("category").applyInPandas(apply_newton_step, _FIT_SCHEMA),
            "fit",
        )
        if fit.where(col("gain") > TOLERANCE).isEmpty():
            return fit
    raise ArithmeticError(
        f"the elasticities have not converged after {MAX_STEPS} steps"
    )
