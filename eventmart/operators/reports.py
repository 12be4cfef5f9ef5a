"""The seven business reports and the two per-user tables they build on.

Each report takes the events fact (with or without ``event_id``) and returns a small
DataFrame. Ratios are rounded half-up to two places from whole numbers (counts or cents),
so they are exact; money totals stay exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.calendar import day_of_week, day_type, event_date
from eventmart.functions.ratios import half_up_pct, half_up_ratio, mean_half_up, money_mean_sql, pct_sql, ratio_sql
from eventmart.operators.star import with_star
from eventmart.schema import ADD_TO_CART, MONEY_SUM_TYPE, PRODUCT_VIEW, PURCHASE

def _is(event_type: str):
    return F.col("event_type") == F.lit(event_type)


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def _money_sum(c):
    """Exact sum of a money column, widened so it cannot overflow."""
    return F.sum(c).cast(MONEY_SUM_TYPE)


def top_products(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-viewed products, their share of all views, and their cart and purchase rows.

    Counts are taken over all event types in one pass, which also gives the total of all
    products; the total is sorted to the top and so joins the ``k`` products without another pass.
    """
    is_total = F.grouping("product_id").alias("_is_total")
    per_product = (
        fact.rollup("product_id")
        .agg(
            is_total,
            _count_if(_is(PRODUCT_VIEW)).alias("view_count"),
            _count_if(_is(ADD_TO_CART)).alias("add_to_cart_count"),
            _count_if(_is(PURCHASE)).alias("purchase_count"),
        )
        .where(F.col("view_count") > 0)
    )
    first = per_product.orderBy(F.col("_is_total").desc(), F.col("view_count").desc(), F.col("product_id").asc()).limit(k + 1)
    # A window over these k + 1 rows only.
    with_total = first.withColumn("_all_views", F.max("view_count").over(Window.partitionBy()))
    return with_total.where("_is_total = 0").select(
        "product_id",
        "view_count",
        half_up_pct(F.col("view_count"), F.col("_all_views")).alias("pct_of_all_views"),
        "add_to_cart_count",
        "purchase_count",
    ).orderBy(F.col("view_count").desc(), F.col("product_id").asc())


def _funnel_rates(viewed, carted, purchased):
    return [
        half_up_pct(carted, viewed).alias("view_to_cart_pct"),
        half_up_pct(purchased, carted).alias("cart_to_purchase_pct"),
        half_up_pct(purchased, viewed).alias("overall_conversion_pct"),
    ]


def conversion_funnel(fact: DataFrame) -> DataFrame:
    """Users who ever viewed, carted and purchased; stages are independent, so a rate can exceed 100."""
    per_user = fact.groupBy("user_id").agg(
        F.max(_is(PRODUCT_VIEW).cast("int")).alias("viewed"),
        F.max(_is(ADD_TO_CART).cast("int")).alias("carted"),
        F.max(_is(PURCHASE).cast("int")).alias("purchased"),
    )
    totals = per_user.agg(
        _count_if(F.col("viewed") == 1).alias("users_who_viewed"),
        _count_if(F.col("carted") == 1).alias("users_who_carted"),
        _count_if(F.col("purchased") == 1).alias("users_who_purchased"),
    )
    v, c, p = F.col("users_who_viewed"), F.col("users_who_carted"), F.col("users_who_purchased")
    return totals.select(v, c, p, *_funnel_rates(v, c, p))


def daily_active_users(fact: DataFrame, n: int = 14, grain: str = "day") -> DataFrame:
    """Distinct users and events for the ``n`` latest dates that have events; NULL times excluded.

    ``grain="instant"`` groups by the exact event time instead of its date (the ``date``
    column then holds that instant), for comparison with per-instant reporting.
    """
    if grain not in ("day", "instant"):
        raise ValueError(f"unknown grain: {grain!r}")
    period = event_date("timestamp") if grain == "day" else F.col("timestamp")
    daily = (
        fact.where(F.col("timestamp").isNotNull())
        .groupBy(period.alias("date"))
        .agg(F.count_distinct("user_id").alias("unique_users"), F.count(F.lit(1)).alias("total_events"))
    )
    latest = daily.orderBy(F.col("date").desc()).limit(n)
    return latest.select(
        "date",
        day_of_week("date").alias("day_of_week"),
        day_type("date").alias("day_type"),
        "unique_users",
        "total_events",
        half_up_ratio("total_events", "unique_users").alias("avg_events_per_user"),
    ).orderBy(F.col("date").desc())


# Activity bands, by number of events: (label, lowest count, highest count or None).
SEGMENT_BANDS = [
    ("Never Active", 0, 0),
    ("Low Activity (1-5 events)", 1, 5),
    ("Medium Activity (6-20 events)", 6, 20),
    ("High Activity (20+ events)", 21, None),
]


def activity_band(events_col="event_count", bands=SEGMENT_BANDS):
    c = F.col(events_col) if isinstance(events_col, str) else events_col
    expr = None
    for label, low, high in bands:
        cond = c >= low if high is None else c.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def user_segments(activity: DataFrame, bands=SEGMENT_BANDS) -> DataFrame:
    """Bands users by event count and averages events, purchases and spend per band."""
    grouped = activity.groupBy(activity_band("event_count", bands).alias("user_segment")).agg(
        F.count(F.lit(1)).alias("user_count"),
        F.sum("event_count").alias("_events"),
        F.sum("purchases").alias("_purchases"),
        _money_sum("total_spent").alias("_spent"),
    )
    # At most one row per band, so this window runs over a handful of rows.
    all_users = F.sum("user_count").over(Window.partitionBy())
    return grouped.select(
        "user_segment",
        "user_count",
        half_up_pct(F.col("user_count"), all_users).alias("pct_of_users"),
        half_up_ratio("_events", "user_count").alias("avg_events_per_user"),
        half_up_ratio("_purchases", "user_count").alias("avg_purchases"),
        mean_half_up("_spent", "user_count", total_places=2).alias("avg_spent"),
    ).orderBy(F.col("user_count").desc(), F.col("user_segment"))


def user_purchases(fact: DataFrame) -> DataFrame:
    """Per buyer over purchases with a positive amount: count, spend, mean order value, first and last time."""
    buys = fact.where(_is(PURCHASE) & (F.col("amount") > 0))
    per_user = buys.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        _money_sum("amount").alias("total_spent"),
        F.min("timestamp").alias("first_purchase_date"),
        F.max("timestamp").alias("last_purchase_date"),
    )
    return per_user.select(
        "user_id",
        "purchase_count",
        "total_spent",
        (F.col("total_spent").cast("double") / F.col("purchase_count")).alias("avg_order_value"),
        "first_purchase_date",
        "last_purchase_date",
    )


def purchase_metrics(purchases: DataFrame) -> DataFrame:
    """Buyers, repeat buyers, revenue, and averages over ``user_purchases`` rows; always one row.

    ``avg_order_value`` is the mean of each buyer's own mean order value, computed from the
    exact per-buyer quotients.
    """
    buyer_mean = F.col("total_spent").cast(MONEY_SUM_TYPE) / F.col("purchase_count")
    totals = purchases.agg(
        F.count(F.lit(1)).alias("total_purchasers"),
        _count_if(F.col("purchase_count") >= 2).alias("repeat_purchasers"),
        _money_sum("total_spent").alias("total_revenue"),
        F.sum("purchase_count").alias("_purchases"),
        F.sum(buyer_mean).alias("_sum_of_means"),
    )
    buyers = F.col("total_purchasers")
    return totals.select(
        "total_purchasers",
        "repeat_purchasers",
        half_up_pct("repeat_purchasers", buyers).alias("repeat_purchase_rate_pct"),
        "total_revenue",
        mean_half_up("total_revenue", buyers, total_places=2).alias("avg_revenue_per_user"),
        F.round(F.col("_sum_of_means") / F.when(buyers > 0, buyers), 2).cast("double").alias("avg_order_value"),
        half_up_ratio("_purchases", buyers).alias("avg_purchases_per_user"),
    )


def purchaser_journeys(fact: DataFrame) -> DataFrame:
    """Every fact row of users with any purchase, ordered by user, time (NULLs first), then id.

    A left-semi join keeps the purchasers' rows; adaptive execution splits a hot user's
    partition on the fact side.
    """
    purchasers = fact.where(_is(PURCHASE)).select("user_id").distinct()
    rows = fact.join(purchasers, "user_id", "left_semi")
    return rows.select("user_id", "event_id", "event_type", "product_id", "amount", "timestamp").orderBy(
        F.col("user_id").asc_nulls_first(), F.col("timestamp").asc_nulls_first(), F.col("event_id").asc()
    )


def day_type_behavior(fact: DataFrame) -> DataFrame:
    """Weekend against weekday: users, events, views, carts, purchases and revenue per user."""
    grouped = (
        fact.where(F.col("timestamp").isNotNull())
        .groupBy(day_type("timestamp").alias("day_type"))
        .agg(
            F.count_distinct("user_id").alias("total_users"),
            F.count(F.lit(1)).alias("total_events"),
            _count_if(_is(PRODUCT_VIEW)).alias("product_views"),
            _count_if(_is(ADD_TO_CART)).alias("add_to_carts"),
            _count_if(_is(PURCHASE)).alias("purchases"),
            F.coalesce(_money_sum(F.when(_is(PURCHASE), F.col("amount"))), F.lit(0).cast(MONEY_SUM_TYPE)).alias("_revenue"),
        )
    )
    return grouped.select(
        "day_type",
        "total_users",
        "total_events",
        half_up_ratio("total_events", "total_users").alias("avg_events_per_user"),
        "product_views",
        "add_to_carts",
        "purchases",
        F.col("_revenue").cast("double").alias("revenue"),
        mean_half_up("_revenue", "total_users", total_places=2).alias("revenue_per_user"),
    ).orderBy("day_type")


def user_activity(users: DataFrame, fact: DataFrame) -> DataFrame:
    """Per user of ``users``: events, distinct products touched, purchases and spend; zeros for no events.

    The fact is aggregated per user first, then joined, so the join sees one row per user.
    """
    per_user = fact.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("product_id").alias("products_viewed"),
        _count_if(_is(PURCHASE)).alias("purchases"),
        _money_sum(F.when(_is(PURCHASE), F.col("amount"))).alias("total_spent"),
    )
    joined = users.select("user_id").join(per_user, "user_id", "left")
    return joined.select(
        "user_id",
        F.coalesce("event_count", F.lit(0)).cast("bigint").alias("event_count"),
        F.coalesce("products_viewed", F.lit(0)).cast("bigint").alias("products_viewed"),
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce("total_spent", F.lit(0).cast(MONEY_SUM_TYPE)).alias("total_spent"),
    )


# Reference SQL (DuckDB) for each report, over the delivery-log tables -------------------

TOP_PRODUCTS_SQL = with_star(
    f"""SELECT product_id, view_count, {pct_sql('view_count', 'all_views')} AS pct_of_all_views,
       add_to_cart_count, purchase_count
FROM (SELECT product_id,
             count(*) FILTER (WHERE event_type = 'product_view') AS view_count,
             count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart_count,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
      FROM fact GROUP BY product_id),
     (SELECT count(*) AS all_views FROM fact WHERE event_type = 'product_view')
WHERE view_count > 0
ORDER BY view_count DESC, product_id ASC LIMIT 10"""
)

CONVERSION_FUNNEL_SQL = with_star(
    f"""SELECT v AS users_who_viewed, c AS users_who_carted, p AS users_who_purchased,
       {pct_sql('c', 'v')} AS view_to_cart_pct, {pct_sql('p', 'c')} AS cart_to_purchase_pct,
       {pct_sql('p', 'v')} AS overall_conversion_pct
FROM (SELECT count(DISTINCT user_id) FILTER (WHERE event_type = 'product_view') AS v,
             count(DISTINCT user_id) FILTER (WHERE event_type = 'add_to_cart') AS c,
             count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS p FROM fact)"""
)

DAILY_ACTIVE_USERS_SQL = with_star(
    f"""SELECT date, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
       CASE WHEN dayofweek(date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       unique_users, total_events, {ratio_sql('total_events', 'unique_users')} AS avg_events_per_user
FROM (SELECT CAST(timestamp AS DATE) AS date, count(DISTINCT user_id) AS unique_users, count(*) AS total_events
      FROM fact WHERE timestamp IS NOT NULL GROUP BY 1 ORDER BY 1 DESC LIMIT 14)"""
)

USER_ACTIVITY_SQL = with_star(
    """SELECT u.user_id, coalesce(a.event_count, 0) AS event_count, coalesce(a.products_viewed, 0) AS products_viewed,
       coalesce(a.purchases, 0) AS purchases, coalesce(a.total_spent, 0) AS total_spent
FROM (SELECT DISTINCT user_id FROM silver) u
LEFT JOIN (SELECT user_id, count(*) AS event_count, count(DISTINCT product_id) AS products_viewed,
                  count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
                  sum(amount) FILTER (WHERE event_type = 'purchase') AS total_spent
           FROM fact GROUP BY user_id) a ON u.user_id = a.user_id"""
)

USER_SEGMENTS_SQL = with_star(
    f"""SELECT user_segment, user_count, {pct_sql('user_count', 'all_users')} AS pct_of_users,
       {ratio_sql('events', 'user_count')} AS avg_events_per_user,
       {ratio_sql('purchases', 'user_count')} AS avg_purchases,
       {money_mean_sql('spent', 'user_count')} AS avg_spent
FROM (SELECT CASE WHEN event_count = 0 THEN 'Never Active'
                  WHEN event_count <= 5 THEN 'Low Activity (1-5 events)'
                  WHEN event_count <= 20 THEN 'Medium Activity (6-20 events)'
                  ELSE 'High Activity (20+ events)' END AS user_segment,
             count(*) AS user_count, sum(event_count) AS events, sum(purchases) AS purchases,
             sum(total_spent) AS spent
      FROM (SELECT u.user_id, coalesce(a.n, 0) AS event_count, coalesce(a.p, 0) AS purchases,
                   coalesce(a.s, 0) AS total_spent
            FROM (SELECT DISTINCT user_id FROM silver) u
            LEFT JOIN (SELECT user_id, count(*) AS n, count(*) FILTER (WHERE event_type = 'purchase') AS p,
                              sum(amount) FILTER (WHERE event_type = 'purchase') AS s
                       FROM fact GROUP BY user_id) a ON u.user_id = a.user_id)
      GROUP BY 1),
     (SELECT count(DISTINCT user_id) AS all_users FROM silver)"""
)

USER_PURCHASES_SQL = with_star(
    """SELECT user_id, count(*) AS purchase_count, sum(amount) AS total_spent,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_order_value,
       min(timestamp) AS first_purchase_date, max(timestamp) AS last_purchase_date
FROM fact WHERE event_type = 'purchase' AND amount > 0 GROUP BY user_id"""
)

PURCHASE_METRICS_SQL = with_star(
    f"""SELECT b AS total_purchasers, r AS repeat_purchasers, {pct_sql('r', 'b')} AS repeat_purchase_rate_pct,
       rev AS total_revenue, {money_mean_sql('rev', 'b')} AS avg_revenue_per_user,
       CASE WHEN b > 0 THEN round(som / b, 2) END AS avg_order_value,
       {ratio_sql('n', 'b')} AS avg_purchases_per_user
FROM (SELECT count(*) AS b, count(*) FILTER (WHERE purchase_count >= 2) AS r, sum(total_spent) AS rev,
             sum(purchase_count) AS n, sum(CAST(total_spent AS DECIMAL(38, 12)) / purchase_count) AS som
      FROM (SELECT user_id, count(*) AS purchase_count, sum(amount) AS total_spent
            FROM fact WHERE event_type = 'purchase' AND amount > 0 GROUP BY user_id))"""
)

PURCHASER_JOURNEYS_SQL = with_star(
    """SELECT user_id, event_id, event_type, product_id, amount, timestamp FROM fact
WHERE user_id IN (SELECT user_id FROM fact WHERE event_type = 'purchase')
ORDER BY user_id, timestamp ASC NULLS FIRST, event_id"""
)

DAY_TYPE_BEHAVIOR_SQL = with_star(
    f"""SELECT day_type, total_users, total_events, {ratio_sql('total_events', 'total_users')} AS avg_events_per_user,
       product_views, add_to_carts, purchases, CAST(revenue AS DOUBLE) AS revenue,
       {money_mean_sql('revenue', 'total_users')} AS revenue_per_user
FROM (SELECT CASE WHEN dayofweek(timestamp) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
             count(DISTINCT user_id) AS total_users, count(*) AS total_events,
             count(*) FILTER (WHERE event_type = 'product_view') AS product_views,
             count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_carts,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
             coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS revenue
      FROM fact WHERE timestamp IS NOT NULL GROUP BY 1)"""
)
