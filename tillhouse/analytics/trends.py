"""Sales trends over time.

The window functions here run over daily or monthly aggregates, whose row count depends on the
date range rather than the sales volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    datediff,
    expr,
    lit,
    sort_array,
    weekday,
    year,
    zeroifnull,
)

from tillhouse.analytics import sales
from tillhouse.functions.dates import utc_day, utc_month
from tillhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    money_or_zero,
    money_sum,
    ratio,
)
from tillhouse.operators.ordered import with_running_totals
from tillhouse.operators.skew import aggregate_by_key
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Shop


def build_daily_series(shop: Shop) -> DataFrame:
    """Return daily ``orders`` and ``revenue`` from first sale to last, filling gaps with zeros."""
    daily = materialize(sales.mart_sales_daily(shop), "daily")
    calendar = daily.selectExpr("sequence(min(sales_date), max(sales_date)) AS days")
    return (
        calendar.selectExpr("explode(days) AS sales_date")
        .join(daily, "sales_date", "left")
        .select(
            "sales_date",
            zeroifnull("orders").alias("orders"),
            money_or_zero("revenue").alias("revenue"),
        )
    )


def daily_sales_trend(shop: Shop) -> DataFrame:
    """Return daily sales with rolling 7-day, year-to-date and 52-week lagged revenue."""
    # Explode each day into the dates whose 7-day window or 364-day lag includes it.
    day_offsets = "explode(concat(sequence(0, 6), array(364))) AS age"
    ytd_window = Window.partitionBy(year("sales_date")).orderBy("sales_date")
    return (
        build_daily_series(shop)
        .selectExpr("*", day_offsets)
        .groupBy(expr("sales_date + age AS sales_date"))
        .agg(
            expr("max(orders) FILTER (WHERE age = 0) AS orders"),
            expr("max(revenue) FILTER (WHERE age = 0) AS revenue"),
            money_sum(expr("IF(age < 7, revenue, 0)")).alias("revenue_7d"),
            expr("max(revenue) FILTER (WHERE age = 364) AS revenue_year_ago"),
        )
        .filter("orders IS NOT NULL")
        .withColumn(
            "revenue_ytd", F.sum("revenue").over(ytd_window).cast(MONEY_TOTAL_TYPE)
        )
        .select(
            "sales_date",
            "orders",
            "revenue",
            "revenue_7d",
            "revenue_ytd",
            "revenue_year_ago",
        )
    )


def daily_sales_anomalies(shop: Shop, weeks: int = 7, factor: int = 2) -> DataFrame:
    """Find days whose orders differ from that weekday's recent median by over ``factor`` times."""
    weekday_window = Window.partitionBy(weekday("sales_date")).orderBy("sales_date")
    history = sort_array(
        collect_list("orders").over(weekday_window.rowsBetween(-weeks, -1))
    )
    direction = f"""CASE WHEN orders > {factor} * usual_orders THEN 'spike'
                         WHEN {factor} * orders < usual_orders THEN 'drop' END"""
    return (
        build_daily_series(shop)
        .withColumn("history", history)
        .filter(f"size(history) = {weeks}")
        .selectExpr(
            "sales_date", "orders", f"get(history, {weeks // 2}) AS usual_orders"
        )
        .withColumn("direction", expr(direction))
        .filter("direction IS NOT NULL")
    )


def category_monthly_growth(shop: Shop) -> DataFrame:
    """Compute each category's monthly revenue share and month-over-month growth."""
    monthly = (
        sales.aggregate_by_product(shop, utc_month("cart_date").alias("sales_month"))
        .filter("sales_month IS NOT NULL")
        .groupBy("sales_month", "category")
        .agg(money_or_zero(F.sum("revenue")).alias("revenue"))
    )
    previous_month_window = """PARTITION BY category ORDER BY 12 * year(sales_month) + month(sales_month)
                      RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"""
    return monthly.selectExpr(
        "*",
        "sum(revenue) OVER (PARTITION BY sales_month) AS month_total",
        f"max(revenue) OVER ({previous_month_window}) AS previous_revenue",
    ).select(
        "sales_month",
        "category",
        "revenue",
        ratio("revenue", "month_total").alias("revenue_share"),
        "previous_revenue",
        ratio("revenue - previous_revenue", "greatest(previous_revenue, 0)").alias(
            "growth"
        ),
    )


def order_value_monthly(shop: Shop) -> DataFrame:
    """Compute the mean, exact median, exact 90th percentile and maximum order value per month."""
    num_tasks = sales.estimate_sales_tasks(shop)
    order_values = (
        sales.orders(shop)
        .filter(f"{sales.HAS_DATE} AND revenue IS NOT NULL")
        .withColumns({"sales_month": utc_month("cart_date"), "count": lit(1)})
    )
    histogram = aggregate_by_key(
        order_values,
        ["sales_month", "revenue"],
        F.sum("count").alias("count"),
        tasks=num_tasks,
    )
    return (
        with_running_totals(
            histogram, ["sales_month"], ["revenue"], num_tasks, orders="count"
        )
        .groupBy("sales_month")
        .agg(
            F.sum("count").alias("orders"),
            ratio("sum(revenue * count)", "sum(count)").alias("mean_value"),
            expr(
                "min(revenue) FILTER (WHERE 2 * running_orders >= total_orders) median_value"
            ),
            expr(
                "min(revenue) FILTER (WHERE 10 * running_orders >= 9 * total_orders) p90_value"
            ),
            F.max("revenue").alias("max_value"),
        )
    )


def late_carts(shop: Shop, expected_lag_days: int = 1) -> DataFrame:
    """Report the count and revenue of late-arriving orders for each sales date."""
    return (
        sales.orders(shop)
        .filter(sales.HAS_DATE)
        .withColumn("sales_date", utc_day("cart_date"))
        .withColumn("lag", datediff(utc_day("cart_inserted_at"), "sales_date"))
        .groupBy("sales_date")
        .agg(
            count("*").alias("orders"),
            expr(f"count_if(lag > {expected_lag_days}) AS late_orders"),
            F.max("lag").alias("max_lag_days"),
            money_sum("revenue").alias("revenue"),
            money_sum(expr(f"IF(lag > {expected_lag_days}, revenue, NULL)")).alias(
                "late_revenue"
            ),
        )
    )
