"""Customer analytics: rankings, RFM scores, cohort retention and identity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, desc, expr, lit

from tillhouse.analytics import sales
from tillhouse.functions.dates import utc_day, utc_month
from tillhouse.functions.numbers import money_or_zero, money_sum, ratio
from tillhouse.operators.components import connected_components
from tillhouse.operators.ordered import with_running_totals
from tillhouse.operators.skew import as_lookup, aggregate_by_key
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Shop


def top_customers_ranked(shop: Shop, limit: int = 100) -> DataFrame:
    """Return the top customers by revenue, ranked from 1, breaking ties by lowest ID."""
    totals_df = sales.aggregate_by_customer(shop).dropna()
    top_totals_df = totals_df.orderBy(desc("total_revenue"), "customer_id").limit(limit)
    sort_struct = "struct(-total_revenue, customer_id, orders, total_revenue)"
    ranked_df = materialize(
        top_totals_df.selectExpr(f"sort_array(collect_list({sort_struct})) AS ranking")
        .selectExpr("posexplode(ranking) AS (above, customer)")
        .selectExpr("above + 1 AS place", "customer.*"),
        "ranking",
    )
    # A left join cannot broadcast its small left side, so filter customers with a semi join
    # first to avoid shuffling the whole table.
    top_customers_df = shop.customers.join(
        ranked_df.selectExpr("customer_id AS id"), "id", "semi"
    )
    return sales.join_customers(
        ranked_df, Shop.of(customers=top_customers_df), "username"
    ).select("place", "customer_id", "username", "orders", "total_revenue")


def compute_rfm_metrics(shop: Shop) -> DataFrame:
    """Compute ``recency_days``, ``orders`` and ``revenue`` for each buyer.

    Recency is measured relative to the shop's latest order date.
    """
    orders_df = sales.orders(shop).filter(sales.HAS_DATE_AND_CUSTOMER)
    totals_df = aggregate_by_key(
        orders_df.withColumns({"last_day": utc_day("cart_date"), "orders": lit(1)}),
        ["customer_id"],
        F.max("last_day").alias("last_day"),
        F.sum("orders").alias("orders"),
        money_or_zero(F.sum("revenue")).alias("revenue"),
        tasks=sales.estimate_sales_tasks(shop),
    )
    buyers_df = materialize(totals_df, "buyers")
    latest_epoch_day = buyers_df.selectExpr("max(unix_date(last_day))").first()[0] or 0
    return buyers_df.selectExpr(
        "customer_id",
        f"{latest_epoch_day} - unix_date(last_day) AS recency_days",
        "orders",
        "revenue",
    )


def customer_rfm(shop: Shop) -> DataFrame:
    """Assign RFM scores from 1 to 5 by the share of buyers strictly worse on each metric."""
    buyers_df = compute_rfm_metrics(shop)
    metric_exprs = {
        "r_score": "-recency_days",
        "f_score": "orders",
        "m_score": "revenue",
    }
    histogram_df = (
        buyers_df.selectExpr(
            *(
                f"{metric_expr} AS {score_col}"
                for score_col, metric_expr in metric_exprs.items()
            )
        )
        .unpivot([], list(metric_exprs), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    cumulative_df = with_running_totals(
        histogram_df, ["measure"], ["merit"], buyers="count"
    )
    quintile_expr = "INT(1 + 5 * (running_buyers - count) DIV total_buyers)"
    scores_df = materialize(
        cumulative_df.selectExpr("measure", "merit", f"{quintile_expr} AS score"),
        "scale",
    )
    for score_col, metric_expr in metric_exprs.items():
        lookup_df = scores_df.filter(f"measure = '{score_col}'").selectExpr(
            "merit", f"score AS {score_col}"
        )
        buyers_df = buyers_df.join(lookup_df, expr(f"merit = {metric_expr}")).drop(
            "merit"
        )
    return buyers_df


def cohort_retention(shop: Shop) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first order month."""
    customer_months_df = aggregate_by_key(
        sales.orders(shop)
        .filter(sales.HAS_DATE_AND_CUSTOMER)
        .withColumn("month", utc_month("cart_date")),
        ["customer_id", "month"],
        F.sum("revenue").alias("revenue"),
        tasks=sales.estimate_sales_tasks(shop),
        together=["customer_id"],
    )
    return (
        customer_months_df.selectExpr(
            "*", "min(month) OVER (PARTITION BY customer_id) AS cohort_month"
        )
        .selectExpr(
            "*", "CAST(months_between(month, cohort_month) AS INT) AS months_since"
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            count("*").alias("active_customers"), money_sum("revenue").alias("revenue")
        )
        .selectExpr(
            "*", "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
        )
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            ratio("active_customers", "cohort_size").alias("retention"),
            "revenue",
        )
    )


def customer_identity_clusters(shop: Shop) -> DataFrame:
    """Cluster accounts by shared email address or phone number and sum revenue per cluster.

    Each account is linked only to the lowest account ID with the same contact, so a placeholder
    value shared by thousands of accounts produces thousands of edges rather than millions.
    """
    contacts_df = shop.customers.selectExpr(
        "id",
        """stack(2, 'email', lower(trim(email)), 'phone', regexp_replace(phone, '[^0-9]', ''))
           AS (kind, contact)""",
    ).filter("IF(kind = 'email', contact <> '', contact RLIKE '[1-9]')")
    shared_contacts_df = as_lookup(
        contacts_df.groupBy("kind", "contact")
        .agg(F.min("id").alias("first_id"), count("*").alias("accounts"))
        .filter("accounts > 1")
    )
    components_df = connected_components(
        contacts_df.join(shared_contacts_df, ["kind", "contact"]), "id", "first_id"
    )

    revenue_df = sales.aggregate_by_customer(shop).selectExpr(
        "customer_id AS node", "total_revenue"
    )
    accounts_df = materialize(
        shop.customers.selectExpr("id AS node")
        .join(components_df, "node", "left")
        .join(revenue_df, "node", "left")
        .withColumn("cluster_id", coalesce("component", "node"))
        .withColumnRenamed("node", "customer_id"),
        "accounts",
    )
    clusters_df = accounts_df.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"),
        money_or_zero(F.sum("total_revenue")).alias("cluster_revenue"),
    )
    return accounts_df.join(as_lookup(clusters_df), "cluster_id").select(
        "customer_id", *clusters_df.columns
    )
