"""Multi-week forecasts of daily orders per category."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, collect_list, datediff, expr, flatten

from tillhouse.analytics import sales
from tillhouse.functions.dates import utc_day
from tillhouse.sources.tables import Shop

# The level is the median over this many weeks, making it robust to a promotion or an outage.
LEVEL_WEEKS = 5
YEAR_WEEKS = 52
# Shrinks the seasonal factor toward 1: last year's change gets half weight at this weekly volume.
SEASON_SHRINKAGE = 200
# Pseudocount added to each weekday, which keeps a small category's weekday shares nearly uniform.
WEEKDAY_SHRINKAGE = 5


def forecast_category_orders(shop: Shop, start: date, weeks: int = 4) -> DataFrame:
    """Return ``forecast_orders`` and ``actual_orders`` per category and day from ``start``.

    The forecast multiplies the recent weekly level, a seasonal factor from the same period last
    year, and the weekday's share of weekly orders. It uses only orders from before ``start``.
    """
    start_sql = f"DATE '{start.isoformat()}'"
    # Wrap the category in a struct so that collect_set keeps nulls.
    cart_categories = sales.aggregate_by_cart(
        shop,
        expr("collect_set(struct(category)) AS categories"),
        merge=lambda sets: array_distinct(flatten(collect_list(sets))),
    )
    daily_orders = (
        cart_categories.filter(sales.HAS_DATE)
        .selectExpr("cart_date", "inline(categories)")
        .groupBy(
            "category", datediff(utc_day("cart_date"), expr(start_sql)).alias("day")
        )
        .count()
    )
    # Collect each category's time series into one map, bounded at one entry per calendar day.
    series = (
        daily_orders.groupBy("category")
        .agg(expr("map_from_entries(collect_list(struct(day, count))) AS orders_on"))
        .filter("array_min(map_keys(orders_on)) < 0")
    )
    level = _weekly_median_sql(-LEVEL_WEEKS, LEVEL_WEEKS)
    level_year_ago = _weekly_median_sql(-YEAR_WEEKS - LEVEL_WEEKS, LEVEL_WEEKS)
    horizon_level_year_ago = _weekly_median_sql(-YEAR_WEEKS, weeks)
    seasonal_factor = f"""IF({level_year_ago} = 0, 1,
        ({horizon_level_year_ago} + {SEASON_SHRINKAGE}) / ({level_year_ago} + {SEASON_SHRINKAGE}))"""
    weekday_orders = _total_orders_sql(f"sequence(day % 7 - 7 * {YEAR_WEEKS}, -1, 7)")
    weekday_share = (
        f"({weekday_orders} + {WEEKDAY_SHRINKAGE}) / (year + 7 * {WEEKDAY_SHRINKAGE})"
    )
    return (
        series.selectExpr(
            "*",
            f"{level} * {seasonal_factor} AS weekly",
            f"{_total_orders_sql(f'sequence(-7 * {YEAR_WEEKS}, -1)')} AS year",
        )
        .selectExpr("*", f"explode(sequence(0, {7 * weeks - 1})) AS day")
        .selectExpr(
            "category",
            f"{start_sql} + day AS sales_date",
            "ifnull(orders_on[day], 0) AS actual_orders",
            f"weekly * {weekday_share} AS forecast_orders",
        )
    )


def _total_orders_sql(days_sql: str) -> str:
    return f"aggregate({days_sql}, 0L, (total, d) -> total + ifnull(orders_on[d], 0))"


def _weekly_median_sql(first_week: int, weeks: int) -> str:
    """Build SQL for median weekly orders from ``first_week``, an offset from the forecast start."""
    totals = f"""array_sort(transform(sequence({first_week}, {first_week + weeks - 1}),
                                      w -> {_total_orders_sql("sequence(7 * w, 7 * w + 6)")}))"""
    return f"(({totals}[{(weeks - 1) // 2}] + {totals}[{weeks // 2}]) / 2)"
