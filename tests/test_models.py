"""Tests for model quality on held-out data and for data leakage past the training cutoff."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import count, islice

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    utc_datetime,
    to_dicts,
    create_df,
    to_tuples,
    query_sales_lines,
    write_data_dir,
)
from tillhouse import schemas
from tillhouse.functions.dates import is_before_day
from tillhouse.models.categories import predict_product_category
from tillhouse.models.forecast import forecast_category_orders
from tillhouse.models.repeat_purchase import predict_repeat_purchase
from tillhouse.plans import learning
from tillhouse.plans.learning import FORECAST_START, QUARTER_START
from tillhouse.sources.tables import Shop

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["medium_dir", "awkward_dir"], indirect=True
)


def get_attributed_lines(data_dir):
    lines = query_sales_lines(data_dir)
    return [
        line for line in lines if line["sales_date"] and line["customer_id"] is not None
    ]


def drop_carts_since(shop: Shop, cutoff_date) -> Shop:
    earlier_carts_df = shop.carts.where(is_before_day("cart_date", cutoff_date))
    return Shop.of(
        products=shop.products, carts=earlier_carts_df, cart_items=shop.cart_items
    )


@parametrize_datasets
def test_segments_explain_most_variance(spark, data_dir):
    buyers = pd.DataFrame(to_dicts(learning.customer_segments(spark, data_dir)))
    features = np.log1p(
        buyers[["recency_days", "orders", "revenue"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(buyers.segment).transform("mean")
    expected_ids = {line["customer_id"] for line in get_attributed_lines(data_dir)}
    assert sorted(buyers.customer_id) == sorted(expected_ids)
    assert set(buyers.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.35 * (features**2).sum().sum()


@parametrize_datasets
def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, data_dir
):
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    for line in get_attributed_lines(data_dir):
        purchases = (
            train_purchases if line["sales_date"] < QUARTER_START else test_purchases
        )
        purchases[line["customer_id"]].add(line["product_id"])
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = defaultdict(list)
    for customer, *entry in sorted(
        to_tuples(learning.product_recommendations(spark, data_dir))
    ):
        recommendations[customer].append(entry)

    hits = baseline_hits = 0
    assert recommendations.keys() <= train_purchases.keys()
    for customer, products in train_purchases.items():
        best_sellers = set(
            islice((p for p in ranked_products if p not in products), 10)
        )
        ranks, recommended_ids, scores = (
            zip(*recommendations[customer])
            if recommendations[customer]
            else ((), (), ())
        )
        assert ranks == tuple(range(1, len(best_sellers) + 1))
        assert len(set(recommended_ids) - products) == len(best_sellers)
        assert list(scores) == sorted(scores, reverse=True)
        hits += len(test_purchases[customer].intersection(recommended_ids))
        baseline_hits += len(test_purchases[customer] & best_sellers)
    assert len(train_purchases) < 1000 or hits > baseline_hits


def test_category_accuracy_on_held_out_products(spark, medium_dir):
    rows = to_dicts(learning.predict_product_category(spark, medium_dir))
    split_counts = Counter(row["data_split"] for row in rows)
    correct_count = sum(
        r["label"] == r["predicted_category"] for r in rows if r["data_split"] == "test"
    )
    assert split_counts["test"] == (split_counts["test"] + split_counts["train"]) // 5
    assert correct_count >= 0.65 * split_counts["test"]
    train_labels = {row["label"] for row in rows if row["data_split"] == "train"}
    assert {row["predicted_category"] for row in rows} <= train_labels


@pytest.mark.parametrize(
    ("titles_and_categories", "predictions"),
    [
        ([("Tea", None), (None, " ")], [None, None]),
        ([(None, " CAFÉ "), ("Tea", "")], ["café", "café"]),
        (
            [("Thé", "a"), ("Mug", "b"), ("THÉ!", None), ("mug", None)],
            ["a", "b", "a", "b"],
        ),
    ],
)
def test_category_prediction_with_minimal_training_data(
    spark, titles_and_categories, predictions
):
    rows = [
        (id, title, None, None, category)
        for id, (title, category) in enumerate(titles_and_categories)
    ]
    actual = to_tuples(
        predict_product_category(create_df(spark, schemas.PRODUCTS, rows))
    )
    assert [row[-1] for row in sorted(actual)] == predictions


@parametrize_datasets
def test_repeat_purchase_model_meets_auc_threshold_without_leakage(spark, data_dir):
    carts_by_customer = defaultdict(set)
    repeat_buyers = set()
    for line in get_attributed_lines(data_dir):
        if line["sales_date"] < QUARTER_START:
            carts_by_customer[line["customer_id"]].add(line["cart_id"])
        elif line["sales_date"].year == QUARTER_START.year:
            repeat_buyers.add(line["customer_id"])
    actual = to_tuples(learning.predict_repeat_purchase(spark, data_dir))
    expected = [
        (id, len(cart_ids), id in repeat_buyers)
        for id, cart_ids in carts_by_customer.items()
    ]
    assert_same_rows([row[:3] for row in actual], expected)

    positive_scores = np.array([row[3] for row in actual if row[2]])
    negative_scores = np.array([row[3] for row in actual if not row[2]])
    assert (
        len(actual) < 1000
        or (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.72
    )

    pre_cutoff_shop = drop_carts_since(Shop.in_folder(spark, data_dir), QUARTER_START)
    pre_cutoff_scores = {
        row[0]: row[3]
        for row in to_tuples(predict_repeat_purchase(pre_cutoff_shop, QUARTER_START))
    }
    assert pre_cutoff_scores == {row[0]: row[3] for row in actual}


@parametrize_datasets
def test_forecast_beats_yearly_mean_baseline_without_leakage(spark, data_dir):
    dated_lines = [line for line in query_sales_lines(data_dir) if line["sales_date"]]
    orders = {
        (line["category"], line["sales_date"], line["cart_id"]) for line in dated_lines
    }
    daily_counts = Counter((category, day) for category, day, _ in orders)
    prior_year_counts = Counter(
        category
        for category, day, _ in orders
        if 0 < (FORECAST_START - day).days <= 364
    )
    train_categories = {category for category, day, _ in orders if day < FORECAST_START}
    forecast_dates = [FORECAST_START + timedelta(days=n) for n in range(28)]

    forecast_rows = to_tuples(learning.forecast_category_orders(spark, data_dir))
    expected = [
        (category, day, daily_counts[category, day])
        for category in train_categories
        for day in forecast_dates
    ]
    assert_same_rows([row[:3] for row in forecast_rows], expected)
    assert all(0 <= row[3] < math.inf for row in forecast_rows)
    forecast_error = sum(
        abs(actual - forecast) for _, _, actual, forecast in forecast_rows
    )
    baseline_error = sum(
        abs(actual - prior_year_counts[category] / 364)
        for category, _, actual, _ in forecast_rows
    )
    assert (
        sum(row[2] for row in forecast_rows) < 1000 or forecast_error < baseline_error
    )

    pre_cutoff_shop = drop_carts_since(Shop.in_folder(spark, data_dir), FORECAST_START)
    pre_cutoff_forecast_df = forecast_category_orders(
        pre_cutoff_shop, FORECAST_START
    ).drop("actual_orders")
    assert_same_rows(
        pre_cutoff_forecast_df,
        [(category, day, forecast) for category, day, _, forecast in forecast_rows],
    )


def test_recovers_known_elasticity_from_synthetic_data(spark, tmp_path):
    rng, ids = np.random.default_rng(1), count()
    true_elasticities = {"tea": -2.0, "salt": 0.0}
    product_feed, cart_feed = [], []
    for day, traffic in enumerate([1, 3, 1, 2, 5, 1], start=1):
        run_at = utc_datetime(f"2025-01-0{day}")
        for product_id, category in enumerate([*true_elasticities] * 30):
            price_pct = rng.choice([80, 100, 125])
            price = Decimal(int(price_pct) * (product_id + 1)) / 100
            units = rng.poisson(
                traffic
                * (10 + product_id)
                * (price_pct / 100) ** true_elasticities[category]
            )
            product_feed.append(
                (next(ids), run_at, run_at, product_id, None, price, None, category)
            )
            cart_feed.append(
                (
                    next(ids),
                    run_at,
                    run_at,
                    next(ids),
                    1,
                    f"{run_at:%F}",
                    [(product_id, units)],
                )
            )
    data_dir = write_data_dir(tmp_path, product_feed=product_feed, cart_feed=cart_feed)
    actual = to_dicts(learning.price_elasticity(spark, data_dir))
    assert {row["category"]: row["elasticity"] for row in actual} == pytest.approx(
        true_elasticities, abs=0.15
    )
    assert all(0 < row["std_error"] < 0.1 for row in actual)


@pytest.mark.parametrize(
    ("unchanged", "visitors", "compared_with"),
    [(["tea"] * 20, 3, "category"), (["salt"] * 20, 1, "shop"), ([], 1, None)],
)
def test_elasticity_from_single_day_price_change_requires_control_products(
    spark, tmp_path, unchanged, visitors, compared_with
):
    ids, product_feed, cart_feed = count(), [], []
    for day in range(1, 5):
        run_at = utc_datetime(f"2025-01-0{day}")
        for product_id, category in enumerate(["tea"] * 20 + unchanged):
            price_multiplier = 2 if day == 3 and product_id < 20 else 1
            units = 40 * day * (visitors if day == 3 else 1) // price_multiplier**2
            price = Decimal(price_multiplier * (product_id + 1))
            product_feed.append(
                (next(ids), run_at, run_at, product_id, None, price, None, category)
            )
            cart_feed.append(
                (
                    next(ids),
                    run_at,
                    run_at,
                    next(ids),
                    1,
                    f"{run_at:%F}",
                    [(product_id, units)],
                )
            )
    data_dir = write_data_dir(tmp_path, product_feed=product_feed, cart_feed=cart_feed)
    tea_row = (
        learning.price_elasticity(spark, data_dir).where("category = 'tea'").first()
    )
    assert (tea_row.products, tea_row.compared_with) == (20, compared_with)
    assert tea_row.elasticity == (pytest.approx(-2, abs=0.05) if unchanged else None)
