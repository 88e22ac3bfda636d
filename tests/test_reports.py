"""Edge case tests for reports and audits, with hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal
from math import inf, nan

import pytest

from tests.support import assert_same_rows, utc_datetime, write_data_dir
from tillhouse.plans.catalog import get_jobs

T1 = utc_datetime("2025-01-01")
T2 = utc_datetime("2025-01-02")
T3 = utc_datetime("2025-01-03")
D1, D2 = T1.date(), T2.date()
ONE_MICROSECOND = timedelta(microseconds=1)


def make_product_row(product_id, price, category=None, rating=None, rating_count=None):
    return (
        product_id,
        None,
        price and Decimal(price),
        None,
        category,
        None,
        rating,
        rating_count,
    )


def make_product_feed_row(record_id, run_at, product_id, price):
    return record_id, run_at, run_at, product_id, None, price and Decimal(price)


def make_cart_feed_row(record_id, run_at, cart_id, *lines, when=None):
    return record_id, run_at, run_at, cart_id, 1, when, list(lines)


def make_sales_tables(*orders) -> dict:
    """Build one cart per (customer ID, timestamp, quantity), each with one line at a unit price of 1."""
    return {
        "products": [make_product_row(1, 1)],
        "carts": [
            (id, customer_id, cart_date)
            for id, (customer_id, cart_date, _) in enumerate(orders)
        ],
        "cart_items": [(id, 1, quantity) for id, (*_, quantity) in enumerate(orders)],
    }


@pytest.fixture
def run(request, spark, tmp_path):
    """Return a function that runs a job on the given tables. The test must be named test_<job name>."""
    job = get_jobs()[request.node.name.removeprefix("test_")]
    return lambda base_tables={}, **tables: job(
        spark, write_data_dir(tmp_path, **base_tables | tables)
    )


def test_double_submitted_carts(run):
    timestamps = [
        T1,
        T1,
        T1 + timedelta(seconds=600),
        T1 + timedelta(seconds=1200) + ONE_MICROSECOND,
    ]
    tables = make_sales_tables(
        *((7, ts, None) for ts in timestamps), (7, T1, 0), (8, T1, None)
    )
    assert_same_rows(run(tables), [(1, 7, T1, 0, 1), (2, 7, timestamps[2], 1, 1)])


def test_daily_sales_anomalies(run):
    order_counts = [2] * 49 + [4, 5, 0, 1]
    tables = make_sales_tables(
        *(
            (1, T1 + timedelta(day), 1)
            for day, n in enumerate(order_counts)
            for _ in range(n)
        )
    )
    expected = [(D1 + timedelta(50), 5, 2, "spike"), (D1 + timedelta(51), 0, 2, "drop")]
    assert_same_rows(run(tables), expected)


def test_daily_sales_trend(run):
    units_by_days_ago = {364: 1, 7: 20, 6: 300, 0: 4000}
    tables = make_sales_tables(
        *(
            (1, T1 - timedelta(days_ago), units)
            for days_ago, units in units_by_days_ago.items()
        )
    )
    expected = [
        (date(2024, 12, 31), 0, 0, 320, 321, None),
        (D1, 1, 4000, 4300, 4000, 1),
    ]
    assert_same_rows(run(tables).filter("sales_date >= '2024-12-31'"), expected)


def test_product_abc_classes(run):
    units_by_product = {1: 160, 2: 30, 4: 5, 3: 5, 5: None, 6: -9}
    lines = [(0, id, quantity) for id, quantity in units_by_product.items()]
    actual_df = run(
        products=[make_product_row(id, 1) for id in units_by_product],
        carts=[(0,)],
        cart_items=lines,
    )
    expected = [(1, 1, 160, 0.8, "A"), (2, 2, 30, 0.95, "B"), (3, 3, 5, 0.975, "C")]
    assert_same_rows(actual_df, [*expected, (4, 4, 5, 1.0, "C")])


def test_category_monthly_growth(run):
    units_by_month = {1: 4, 2: 6, 3: None, 4: 5, 6: 5}
    actual_df = run(
        make_sales_tables(
            *(
                (1, utc_datetime(f"2025-0{month}-01"), n)
                for month, n in units_by_month.items()
            )
        )
    )
    expected = [
        (4, 1.0, None, None),
        (6, 1.0, 4, 0.5),
        (0, None, 6, -1.0),
        (5, 1.0, 0, None),
    ]
    assert_same_rows(
        actual_df.drop("sales_month", "category"), [*expected, (5, 1.0, None, None)]
    )


def test_cohort_retention(run):
    february = utc_datetime("2025-02-01")
    tables = make_sales_tables(
        (1, T1, 2),
        (2, february - ONE_MICROSECOND, 3),
        (2, february, None),
        (None, T1, 9),
    )
    assert_same_rows(run(tables), [(D1, 0, 2, 2, 1.0, 5), (D1, 1, 2, 1, 0.5, None)])


def test_customer_rfm(run):
    tables = make_sales_tables(
        (1, T3, 5), (2, T3, 2), (2, T1, 3), (3, T3 - ONE_MICROSECOND, None)
    )
    expected = [(1, 0, 1, 5, 2, 1, 2), (2, 0, 2, 5, 2, 4, 2), (3, 1, 1, 0, 1, 1, 1)]
    assert_same_rows(run(tables), expected)


def test_top_customers_ranked(run):
    tables = make_sales_tables(
        *((id, None, 1) for id in range(101)),
        (500, T1, 2),
        (-1, T1, None),
        (None, T1, 9),
    )
    expected = [(1, 500, None, 1, 2), *((id + 2, id, None, 1, 1) for id in range(99))]
    assert_same_rows(run(tables), expected)


def test_order_value_monthly(run):
    tables = make_sales_tables(
        *((1, T1, value) for value in [None, *range(-1, 9)]), (1, None, 99)
    )
    assert_same_rows(run(tables), [(D1, 10, 3.5, 3, 7, 8)])


def test_repurchase_intervals(run):
    tables = make_sales_tables(
        (1, T1, 1),
        (1, T2 - ONE_MICROSECOND, 1),
        (1, T2, 1),
        (1, T3, 0),
        (1, T2 + timedelta(4), 1),
    )
    assert_same_rows(run(tables), [(1, 1, 1, 2, 2.5, 1)])


def test_late_carts(run):
    carts = [
        (0, 1, T1, T3 - ONE_MICROSECOND),
        (1, 1, T2 - ONE_MICROSECOND, T3),
        (2, 1, T2, T1),
    ]
    actual_df = run(make_sales_tables((1, T1, 2), (1, T1, 3), (1, T2, 4)), carts=carts)
    assert_same_rows(actual_df, [(D1, 2, 1, 2, 5, 3), (D2, 1, 0, -1, 4, None)])


def test_sales_map_grid(run):
    coordinates = [(-0.1, 180.0), (90.0, 0.5), (90.1, 0.0), (nan, 0.0)]
    customers = [
        {"id": id, "lat": lat, "lng": lng} for id, (lat, lng) in enumerate(coordinates)
    ]
    actual_df = run(
        make_sales_tables(*((id, T1, 1) for id in (0, 1, 2, 3, None))),
        customers=customers,
    )
    half_degree = Decimal("0.5")
    assert_same_rows(
        actual_df,
        [
            (-half_degree, 180, 1, 1, 1),
            (90, half_degree, 1, 1, 1),
            (None, None, 2, 3, 3),
        ],
    )


def test_rating_band_sales(run):
    ratings = {1: 5.0, 2: 4.99, 3: 5.01, 4: nan}
    products = [
        make_product_row(id, 2, "tea", rating, 10) for id, rating in ratings.items()
    ]
    actual_df = run(make_sales_tables((1, T1, 1), (1, T1, 2)), products=products).drop(
        "category"
    )
    expected = [
        (5, 1, 0, 10, 3, 6),
        (4, 1, 1, 10, None, None),
        (None, 2, 2, 20, None, None),
    ]
    assert_same_rows(actual_df, expected)


def test_category_spellings(run):
    categories = ["Tea ", "tea", "tea", " ", "", "B", "b"]
    products = [
        make_product_row(id, 2, category)
        for id, category in enumerate(categories, start=1)
    ]
    actual_df = run(make_sales_tables((1, T1, 3)), products=products)
    assert_same_rows(actual_df, [("Tea ", 1, 6, "tea"), ("b", 1, None, "B")])


def test_sales_reconciliation(run):
    lines = [
        (9, None, 1),
        (0, None, 2),
        (0, 2, None),
        (0, 1, None),
        (0, 1, 4),
        (0, 1, 4),
    ]
    actual_df = run(
        products=[make_product_row(1, 3), make_product_row(2, None)],
        carts=[(0, 1, T1)],
        cart_items=lines,
    )
    expected = [(None, "no_cart", 1, 1, None), (D1, "no_product", 1, 2, None)]
    expected += [(D1, "no_price", 1, None, None), (D1, "no_quantity", 1, None, None)]
    assert_same_rows(actual_df, [*expected, (D1, "valued", 2, 8, 24)])


def test_integrity_audit(run):
    actual_df = run(
        carts=[(1, 7), (2, None)], cart_items=[(9, 5, 1), (9, 5, 2), (2,), (2,)]
    )
    expected = [("orphan_lines", 9, None, 2), ("unknown_product", 9, 5, 2)]
    expected += [("repeated_line", 9, 5, 2), ("unknown_product", 2, None, 2)]
    expected += [("cart_without_lines", 1, None, 1), ("unknown_customer", 1, 7, 1)]
    assert_same_rows(actual_df, expected)


def test_table_profile(run):
    values = zip(["", "  ", "a", "A", None, "\t"], [0.0, -0.0, nan, nan, inf, None])
    profile_df = run(
        products=[make_product_row(id, 1, *pair) for id, pair in enumerate(values)]
    )
    actual_df = profile_df.filter(
        "column_name IN ('category', 'rating_rate', 'lat')"
    ).drop("table_name")
    expected = [
        ("category", 6, 1, 2, 0, 5),
        ("rating_rate", 6, 1, 0, 3, 3),
        ("lat", 0, 0, 0, 0, 0),
    ]
    assert_same_rows(actual_df, expected)


def test_product_price_history(run):
    feed = [
        make_product_feed_row(1, T1, 1, 9),
        make_product_feed_row(2, T1, 1, 5),
        make_product_feed_row(3, T2, 1, None),
        make_product_feed_row(0, T3, 1, 5),
    ]
    actual_df = run(products=[make_product_row(1, 5)], product_feed=feed * 2)
    assert_same_rows(
        actual_df, [(1, 1, 5, None, T2), (1, 2, None, T2, T3), (1, 3, 5, T3, None)]
    )


def test_revenue_at_sale_price(run):
    carts = [
        make_cart_feed_row(
            1, T1, 1, (1, 1), (2, 10), when="2025-01-01T23:59:59.999999Z"
        )
    ]
    carts += [make_cart_feed_row(2, T1, 2, (1, 1), (3, 1), when="2025-01-02")]
    prices = [make_product_feed_row(1, T2, 1, 7), make_product_feed_row(2, T2, 2, 3)]
    actual_df = run(
        products=[make_product_row(1, 5)], product_feed=prices, cart_feed=carts
    )
    assert_same_rows(actual_df, [(D1, 2, 1, 5, 37), (D2, 1, 0, 7, 7)])


def test_revenue_restatement(run):
    feed = [
        make_product_feed_row(5, T1, 1, 9),
        make_product_feed_row(1, T2, 1, None),
        make_product_feed_row(2, T2, 2, 10),
    ]
    actual_df = run(
        make_sales_tables((1, T1, 3)),
        cart_items=[(0, 1, 3), (0, 2, 2)],
        product_feed=feed,
    )
    assert_same_rows(actual_df, [(D1, 3, 20, -3, 20)])


def test_refresh_loss_preview(run):
    feed = [
        make_cart_feed_row(1, T1, 0, (1, 1)),
        make_cart_feed_row(2, T2, 1),
        make_cart_feed_row(3, T2, 2),
    ]
    actual_df = run(
        make_sales_tables((1, T1, 2), (1, T1, 3), (1, None, 4)), cart_feed=feed
    )
    assert_same_rows(actual_df, [(D1, 2, 1, 5, 2), (None, 1, 0, 4, None)])


def test_cart_snapshot_diff(run):
    feed = [
        make_cart_feed_row(1, T1, 1, (1, 1), (1, 2), (2, None), (3, None)),
        make_cart_feed_row(2, T1, 2, (1, 5)),
    ]
    feed += [
        make_cart_feed_row(3, T2, 1, (1, 3), (2, None), (3, 0)),
        make_cart_feed_row(4, T2, 1, (4, 1), (None, 1)),
    ]
    expected = [
        (1, 3, "changed", None, 0),
        (1, 4, "added", None, 1),
        (2, 1, "removed", 5, None),
    ]
    assert_same_rows(run(cart_feed=feed * 2), [(T2, *row) for row in expected])


def test_customer_change_log(run):
    feed = [
        (1, T1, T1, 1, "draft"),
        (2, T1, T1, 1, ""),
        (0, T3, T3, 1),
        (3, T1, T1, 2, "new"),
    ]
    actual_df = run(customers=[(1,)], user_feed=feed)
    assert_same_rows(
        actual_df, [(1, T1, "email", None, ""), (1, T3, "email", "", None)]
    )


def test_delisted_records(run):
    carts = [
        make_cart_feed_row(1, T1, 1),
        make_cart_feed_row(2, T1, 2),
        make_cart_feed_row(3, T2, None),
        make_cart_feed_row(4, T3, 2),
    ]
    actual_df = run(
        cart_feed=carts * 2, product_feed=[make_product_feed_row(1, T1, 1, 1)]
    )
    assert_same_rows(actual_df, [("carts", 1, T1, T1, 1, 2)])


def test_load_counts(run):
    feed = [
        make_cart_feed_row(1, T1, 1, (1, 1)),
        make_cart_feed_row(2, T1, 1),
        make_cart_feed_row(3, T1, 2),
    ]
    feed += [make_cart_feed_row(4, T1, None, (1, 1))]
    expected = [("carts", 4, 1, 1, 1, 1), ("cart_items", 2, 1, 0, 1, 0)]
    expected += [(name, 0, 0, 0, 0, 0) for name in ("products", "customers")]
    assert_same_rows(run(carts=[(2,)], cart_feed=feed * 2).drop("run_at"), expected)


def test_fetch_reliability(run):
    responses = [
        (1, 1, 200, "[]"),
        (1, 2, 500, ""),
        (2, 1, 599, "[]"),
        (2, 2, 200, "7"),
    ]
    responses += [(2, 4, 600, "{}"), (3, 6, 200, "[]")]
    actual_df = run(
        api_requests=[(id, T1, "carts", "") for id in (1, 2, 3)],
        api_responses=[
            (id, attempt, T1, *response) for id, attempt, *response in responses
        ]
        * 2,
    )
    assert_same_rows(actual_df, [(T1, "carts", 3, 1, 1, 6, 1, 1, 14 + 30)])
