"""Activity and product reports over the events fact: dashboards, retention, trends.

Distinct-user counts are taken over pre-aggregated (user, period) rows, so every shuffle
carries at most one row per user and period, and a very active user costs no more than any
other. Rolling windows are computed from per-user activity intervals instead of
re-expanding every day into every window it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.calendar import day_of_week, event_date, week_start
from eventmart.functions.ratios import half_up_pct, half_up_ratio, money_mean_sql, pct_sql, ratio_sql, to_cents
from eventmart.operators.star import with_star
from eventmart.schema import ADD_TO_CART, MONEY_SUM_TYPE, PRODUCT_VIEW, PURCHASE


def _is(t):
    return F.col("event_type") == F.lit(t)


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def _zero_money():
    return F.lit(0).cast(MONEY_SUM_TYPE)


def _timed(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("timestamp").isNotNull())


def daily_kpis(fact: DataFrame) -> DataFrame:
    """Per date with events: active users, sessions, events by kind, revenue, buyers and conversion.

    One chain of aggregates: (date, user, session) -> (date, user) -> date, so the raw rows
    are read once and each shuffle carries pre-aggregated rows.
    """
    rows = _timed(fact).withColumn("date", event_date("timestamp"))
    per_session = rows.groupBy("date", "user_id", "session_id").agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(_is(PRODUCT_VIEW)).alias("product_views"),
        _count_if(_is(ADD_TO_CART)).alias("add_to_carts"),
        _count_if(_is(PURCHASE)).alias("purchases"),
        F.sum(F.when(_is(PURCHASE), F.col("amount"))).cast(MONEY_SUM_TYPE).alias("revenue"),
    )
    per_user = per_session.groupBy("date", "user_id").agg(
        F.count("session_id").alias("sessions"),
        F.sum("events").alias("events"),
        F.sum("product_views").alias("product_views"),
        F.sum("add_to_carts").alias("add_to_carts"),
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").cast(MONEY_SUM_TYPE).alias("revenue"),
    )
    per_day = per_user.groupBy("date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("sessions").alias("sessions"),
        F.sum("events").alias("events"),
        F.sum("product_views").alias("product_views"),
        F.sum("add_to_carts").alias("add_to_carts"),
        F.sum("purchases").alias("purchases"),
        F.coalesce(F.sum("revenue").cast(MONEY_SUM_TYPE), _zero_money()).alias("revenue"),
        _count_if(F.col("purchases") > 0).alias("buyers"),
    )
    return per_day.select(
        "date",
        "active_users",
        F.col("sessions").cast("bigint"),
        F.col("events").cast("bigint"),
        F.col("product_views").cast("bigint"),
        F.col("add_to_carts").cast("bigint"),
        F.col("purchases").cast("bigint"),
        "revenue",
        "buyers",
        half_up_pct("buyers", "active_users").alias("conversion_pct"),
    ).orderBy("date")


def _active_days(fact: DataFrame) -> DataFrame:
    """Distinct (user, date) pairs with at least one timed event."""
    return _timed(fact).select("user_id", event_date("timestamp").alias("date")).distinct()


ROLLING_WINDOWS = {"dau": 1, "wau": 7, "mau": 28}


def _marker(day, deltas: dict[str, int], active: int):
    return F.struct(day.alias("d"), *[F.lit(v).alias(k) for k, v in deltas.items()], F.lit(active).alias("active"))


def rolling_active_users(fact: DataFrame, windows: dict[str, int] = ROLLING_WINDOWS) -> DataFrame:
    """Distinct active users over trailing windows of calendar days, for every date with events.

    Each active day of a user covers itself and the next ``days - 1`` days. For consecutive
    active days p < a of one user, a adds coverage from max(a, p + days) up to a + days - 1,
    so a +1 marker at the start, a -1 marker after the end and a running sum over the
    calendar count the users covering each date. The per-user window runs over that user's
    distinct active days only; the running sum runs over one row per calendar day.
    """
    w = Window.partitionBy("user_id").orderBy("date")
    days = _active_days(fact).withColumn("_prev", F.lag("date").over(w))
    none = {name: 0 for name in windows}
    markers = [_marker(F.col("date"), none, 1)]
    for name, span in windows.items():
        start = F.when(F.col("_prev").isNull(), F.col("date")).otherwise(F.greatest("date", F.date_add("_prev", span)))
        markers.append(_marker(start, {**none, name: 1}, 0))
        markers.append(_marker(F.date_add("date", span), {**none, name: -1}, 0))
    exploded = days.select(F.explode(F.array(*markers)).alias("m")).select("m.*")
    per_day = exploded.groupBy(F.col("d").alias("date")).agg(
        *[F.sum(name).alias(name) for name in windows], F.max("active").alias("active")
    )
    # One row per calendar date touched: bounded by the span of the data, not its size.
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    totals = per_day.select("date", "active", *[F.sum(name).over(running).cast("bigint").alias(name) for name in windows])
    return totals.where(F.col("active") == 1).select("date", *windows).orderBy("date")


def _first_per_user(df: DataFrame, col: str, alias: str) -> DataFrame:
    """Adds each user's earliest ``col``; the window holds one user's distinct periods only."""
    return df.withColumn(alias, F.min(col).over(Window.partitionBy("user_id")))


def new_vs_returning_users(fact: DataFrame) -> DataFrame:
    """Per date: active users split into new (first ever event that day) and returning."""
    days = _first_per_user(_active_days(fact), "date", "_first")
    per_day = days.groupBy("date").agg(
        F.count(F.lit(1)).alias("active_users"), _count_if(F.col("date") == F.col("_first")).alias("new_users")
    )
    return per_day.select(
        "date",
        "active_users",
        "new_users",
        (F.col("active_users") - F.col("new_users")).alias("returning_users"),
        half_up_pct("new_users", "active_users").alias("new_pct"),
    ).orderBy("date")


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Weekly cohorts by first activity and the share of each cohort active in each later week."""
    weeks = _timed(fact).select("user_id", week_start("timestamp").alias("week")).distinct()
    active = _first_per_user(weeks, "week", "cohort_week").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    counts = active.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users"))
    # Every cohort member is active in week 0, so that row holds the cohort's size.
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return counts.select(
        "cohort_week",
        "week_offset",
        "active_users",
        size.alias("cohort_size"),
        half_up_pct(F.col("active_users"), size).alias("retention_pct"),
    ).orderBy("cohort_week", "week_offset")


def hourly_traffic_profile(fact: DataFrame) -> DataFrame:
    """Events, distinct users and purchases by day of week (1 = Sunday) and wall-clock hour."""
    rows = _timed(fact).select(
        day_of_week("timestamp").alias("day_of_week"), F.hour("timestamp").alias("hour"), "user_id", "event_type"
    )
    per_user = rows.groupBy("day_of_week", "hour", "user_id").agg(
        F.count(F.lit(1)).alias("events"), _count_if(_is(PURCHASE)).alias("purchases")
    )
    return per_user.groupBy("day_of_week", "hour").agg(
        F.sum("events").alias("events"),
        F.count(F.lit(1)).alias("unique_users"),
        F.sum("purchases").alias("purchases"),
    ).select(
        F.col("day_of_week").cast("int"), F.col("hour").cast("int"), "events", "unique_users", "purchases"
    ).orderBy("day_of_week", "hour")


def weekly_trend(fact: DataFrame) -> DataFrame:
    """Per Monday-based week: active users, events, positive revenue and change from the week before."""
    rows = _timed(fact).withColumn("week_start", week_start("timestamp"))
    per_user = rows.groupBy("week_start", "user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(_is(PURCHASE) & (F.col("amount") > 0), F.col("amount"))).cast(MONEY_SUM_TYPE).alias("revenue"),
    )
    weekly = per_user.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("events").alias("events"),
        F.coalesce(F.sum("revenue").cast(MONEY_SUM_TYPE), _zero_money()).alias("revenue"),
    )
    # One row per week: the previous calendar week is the preceding row only when it is
    # exactly seven days earlier.
    w = Window.orderBy("week_start")
    is_prev = F.lag("week_start").over(w) == F.date_sub("week_start", 7)
    prev_users = F.when(is_prev, F.lag("active_users").over(w))
    prev_revenue = F.when(is_prev, F.lag("revenue").over(w))
    return weekly.select(
        "week_start",
        "active_users",
        "events",
        "revenue",
        half_up_pct(F.col("active_users") - prev_users, prev_users).alias("users_change_pct"),
        half_up_pct(to_cents("revenue") - to_cents(prev_revenue), to_cents(prev_revenue)).alias("revenue_change_pct"),
    ).orderBy("week_start")


def session_metrics_daily(sessions: DataFrame, fact: DataFrame) -> DataFrame:
    """Per session start date: sessions, mean events and duration, and share with a purchase."""
    started = sessions.where(F.col("session_id").isNotNull() & F.col("session_start_time").isNotNull())
    bought = (
        fact.where(_is(PURCHASE) & F.col("session_id").isNotNull())
        .select("session_id", "user_id")
        .distinct()
        .withColumn("_bought", F.lit(1))
    )
    joined = started.join(bought, ["session_id", "user_id"], "left")
    per_day = joined.groupBy(event_date("session_start_time").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("session_event_count").alias("_events"),
        # Decimal, as broken clocks give sessions of decades, whose sum no 64-bit number holds.
        F.sum(F.timestamp_diff("MICROSECOND", "session_start_time", "session_end_time").cast("decimal(20, 0)")).alias("_micros"),
        F.count("_bought").alias("converting_sessions"),
    )
    return per_day.select(
        "date",
        "sessions",
        half_up_ratio("_events", "sessions").alias("avg_events"),
        half_up_ratio(F.col("_micros"), F.col("sessions") * F.lit(1_000_000)).alias("avg_duration_seconds"),
        "converting_sessions",
        half_up_pct("converting_sessions", "sessions").alias("conversion_pct"),
    ).orderBy("date")


def purchase_outcomes(fact: DataFrame) -> DataFrame:
    """Per date: purchases by outcome (case-insensitive, untrimmed), revenue of each and failure rate."""
    outcome = F.lower(F.col("outcome"))
    success = outcome == "success"
    failure = outcome == "failure"
    per_day = (
        _timed(fact)
        .where(_is(PURCHASE))
        .groupBy(event_date("timestamp").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            _count_if(success).alias("successes"),
            _count_if(failure).alias("failures"),
            F.coalesce(F.sum(F.when(success, F.col("amount"))).cast(MONEY_SUM_TYPE), _zero_money()).alias("success_revenue"),
            F.coalesce(F.sum(F.when(failure, F.col("amount"))).cast(MONEY_SUM_TYPE), _zero_money()).alias("failed_revenue"),
        )
    )
    return per_day.select(
        "date",
        "purchases",
        "successes",
        "failures",
        (F.col("purchases") - F.col("successes") - F.col("failures")).alias("unknown"),
        "success_revenue",
        "failed_revenue",
        half_up_pct("failures", "purchases").alias("failure_pct"),
    ).orderBy("date")


def product_conversion_rates(fact: DataFrame) -> DataFrame:
    """Per product: views, carts, purchases, positive revenue and the two step rates."""
    per_product = (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            _count_if(_is(PRODUCT_VIEW)).alias("view_count"),
            _count_if(_is(ADD_TO_CART)).alias("cart_count"),
            _count_if(_is(PURCHASE)).alias("purchase_count"),
            F.coalesce(
                F.sum(F.when(_is(PURCHASE) & (F.col("amount") > 0), F.col("amount"))).cast(MONEY_SUM_TYPE), _zero_money()
            ).alias("revenue"),
        )
    )
    return per_product.select(
        "product_id",
        "view_count",
        "cart_count",
        "purchase_count",
        "revenue",
        half_up_pct("cart_count", "view_count").alias("view_to_cart_pct"),
        half_up_pct("purchase_count", "cart_count").alias("cart_to_purchase_pct"),
    )


def top_revenue_products(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most positive purchase revenue, with purchases, buyers and share."""
    buys = fact.where(_is(PURCHASE) & (F.col("amount") > 0) & F.col("product_id").isNotNull())
    per_user = buys.groupBy("product_id", "user_id").agg(
        F.sum("amount").cast(MONEY_SUM_TYPE).alias("revenue"), F.count(F.lit(1)).alias("purchase_count")
    )
    per_product = per_user.rollup("product_id").agg(
        F.grouping("product_id").alias("_is_total"),
        F.sum("revenue").cast(MONEY_SUM_TYPE).alias("revenue"),
        F.sum("purchase_count").alias("purchase_count"),
        F.count(F.lit(1)).alias("buyers"),
    )
    # The total of all products is sorted to the top, so the window covers k + 1 rows only.
    first = per_product.orderBy(F.col("_is_total").desc(), F.col("revenue").desc(), F.col("product_id").asc()).limit(k + 1)
    with_total = first.withColumn("_total", F.max(to_cents("revenue")).over(Window.partitionBy()))
    return with_total.where("_is_total = 0").select(
        "product_id",
        "revenue",
        "purchase_count",
        "buyers",
        half_up_pct(to_cents("revenue"), F.col("_total")).alias("pct_of_revenue"),
    ).orderBy(F.col("revenue").desc(), F.col("product_id").asc())


def conversion_by_weekday(fact: DataFrame) -> DataFrame:
    """Per day of week: the unordered funnel counts and rates, and pooled positive order value."""
    rows = _timed(fact).withColumn("day_of_week", day_of_week("timestamp"))
    per_user = rows.groupBy("day_of_week", "user_id").agg(
        F.max(_is(PRODUCT_VIEW).cast("int")).alias("_v"),
        F.max(_is(ADD_TO_CART).cast("int")).alias("_c"),
        F.max(_is(PURCHASE).cast("int")).alias("_p"),
        F.sum(F.when(_is(PURCHASE) & (F.col("amount") > 0), F.col("amount"))).cast(MONEY_SUM_TYPE).alias("_rev"),
        _count_if(_is(PURCHASE) & (F.col("amount") > 0)).alias("_orders"),
    )
    per_day = per_user.groupBy("day_of_week").agg(
        _count_if(F.col("_v") == 1).alias("users_who_viewed"),
        _count_if(F.col("_c") == 1).alias("users_who_carted"),
        _count_if(F.col("_p") == 1).alias("users_who_purchased"),
        F.sum("_rev").cast(MONEY_SUM_TYPE).alias("_rev"),
        F.sum("_orders").alias("_orders"),
    )
    v, c, p = F.col("users_who_viewed"), F.col("users_who_carted"), F.col("users_who_purchased")
    return per_day.select(
        F.col("day_of_week").cast("int"),
        v,
        c,
        p,
        half_up_pct(c, v).alias("view_to_cart_pct"),
        half_up_pct(p, c).alias("cart_to_purchase_pct"),
        half_up_pct(p, v).alias("overall_conversion_pct"),
        half_up_ratio(to_cents("_rev"), F.col("_orders") * F.lit(100)).alias("avg_order_value"),
    ).orderBy("day_of_week")


# Reference SQL (DuckDB) over the delivery-log tables ---------------------------------------

_TIMED = "(SELECT *, CAST(timestamp AS DATE) AS date FROM fact WHERE timestamp IS NOT NULL)"

DAILY_KPIS_SQL = with_star(
    f"""SELECT date, count(DISTINCT user_id) AS active_users,
       count(DISTINCT (session_id, user_id)) FILTER (WHERE session_id IS NOT NULL) AS sessions,
       count(*) AS events,
       count(*) FILTER (WHERE event_type = 'product_view') AS product_views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS revenue,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
       {pct_sql("count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase')", "count(DISTINCT user_id)")} AS conversion_pct
FROM {_TIMED} GROUP BY date"""
)

ROLLING_ACTIVE_USERS_SQL = with_star(
    f""", d AS (SELECT DISTINCT user_id, date FROM {_TIMED})
SELECT a.date, count(DISTINCT b.user_id) FILTER (WHERE b.date = a.date) AS dau,
       count(DISTINCT b.user_id) FILTER (WHERE b.date > a.date - 7) AS wau,
       count(DISTINCT b.user_id) AS mau
FROM (SELECT DISTINCT date FROM d) a JOIN d b ON b.date <= a.date AND b.date > a.date - 28
GROUP BY a.date"""
)

NEW_VS_RETURNING_USERS_SQL = with_star(
    f""", d AS (SELECT DISTINCT user_id, date FROM {_TIMED}),
f AS (SELECT user_id, min(date) AS first_date FROM d GROUP BY 1)
SELECT date, count(*) AS active_users, count(*) FILTER (WHERE date = first_date) AS new_users,
       count(*) - count(*) FILTER (WHERE date = first_date) AS returning_users,
       {pct_sql("count(*) FILTER (WHERE date = first_date)", "count(*)")} AS new_pct
FROM d JOIN f USING (user_id) GROUP BY date"""
)

COHORT_RETENTION_SQL = with_star(
    f""", w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timestamp) AS DATE) AS week FROM fact
           WHERE timestamp IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_users
      FROM w JOIN c USING (user_id) GROUP BY 1, 2)
SELECT a.cohort_week, a.week_offset, a.active_users, s.cohort_size,
       {pct_sql('a.active_users', 's.cohort_size')} AS retention_pct
FROM a JOIN s USING (cohort_week)"""
)

HOURLY_TRAFFIC_PROFILE_SQL = with_star(
    """SELECT CAST(dayofweek(timestamp) + 1 AS INTEGER) AS day_of_week, CAST(hour(timestamp) AS INTEGER) AS hour,
       count(*) AS events, count(DISTINCT user_id) AS unique_users,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM fact WHERE timestamp IS NOT NULL GROUP BY 1, 2"""
)

WEEKLY_TREND_SQL = with_star(
    f""", w AS (SELECT CAST(date_trunc('week', timestamp) AS DATE) AS week_start, count(DISTINCT user_id) AS active_users,
              count(*) AS events,
              coalesce(sum(amount) FILTER (WHERE event_type = 'purchase' AND amount > 0), 0) AS revenue
       FROM fact WHERE timestamp IS NOT NULL GROUP BY 1)
SELECT w.week_start, w.active_users, w.events, w.revenue,
       {pct_sql('w.active_users - p.active_users', 'p.active_users')} AS users_change_pct,
       {pct_sql('CAST(w.revenue * 100 AS HUGEINT) - CAST(p.revenue * 100 AS HUGEINT)', 'CAST(p.revenue * 100 AS HUGEINT)')} AS revenue_change_pct
FROM w LEFT JOIN w p ON p.week_start = w.week_start - 7"""
)

SESSION_METRICS_DAILY_SQL = with_star(
    f""", s AS (SELECT session_id, user_id, min(timestamp) AS st, max(timestamp) AS en, count(*) AS n
       FROM silver WHERE session_id IS NOT NULL GROUP BY 1, 2),
b AS (SELECT DISTINCT session_id, user_id FROM fact WHERE event_type = 'purchase')
SELECT CAST(st AS DATE) AS date, count(*) AS sessions, {ratio_sql('sum(n)', 'count(*)')} AS avg_events,
       {ratio_sql('sum(epoch_us(en - st))', 'count(*) * 1000000')} AS avg_duration_seconds,
       count(b.user_id) AS converting_sessions, {pct_sql('count(b.user_id)', 'count(*)')} AS conversion_pct
FROM s LEFT JOIN b USING (session_id, user_id) WHERE st IS NOT NULL GROUP BY 1"""
)

PURCHASE_OUTCOMES_SQL = with_star(
    f""", p AS (SELECT CAST(timestamp AS DATE) AS date, lower(outcome) AS o, amount FROM fact
       WHERE event_type = 'purchase' AND timestamp IS NOT NULL)
SELECT date, count(*) AS purchases, count(*) FILTER (WHERE o = 'success') AS successes,
       count(*) FILTER (WHERE o = 'failure') AS failures,
       count(*) FILTER (WHERE o IS NULL OR o NOT IN ('success', 'failure')) AS unknown,
       coalesce(sum(amount) FILTER (WHERE o = 'success'), 0) AS success_revenue,
       coalesce(sum(amount) FILTER (WHERE o = 'failure'), 0) AS failed_revenue,
       {pct_sql("count(*) FILTER (WHERE o = 'failure')", 'count(*)')} AS failure_pct
FROM p GROUP BY date"""
)

PRODUCT_CONVERSION_RATES_SQL = with_star(
    f""", p AS (SELECT product_id, count(*) FILTER (WHERE event_type = 'product_view') AS view_count,
              count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_count,
              count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
              coalesce(sum(amount) FILTER (WHERE event_type = 'purchase' AND amount > 0), 0) AS revenue
       FROM fact WHERE product_id IS NOT NULL GROUP BY 1)
SELECT product_id, view_count, cart_count, purchase_count, revenue,
       {pct_sql('cart_count', 'view_count')} AS view_to_cart_pct,
       {pct_sql('purchase_count', 'cart_count')} AS cart_to_purchase_pct FROM p"""
)

TOP_REVENUE_PRODUCTS_SQL = with_star(
    f""", b AS (SELECT * FROM fact WHERE event_type = 'purchase' AND amount > 0 AND product_id IS NOT NULL),
p AS (SELECT product_id, sum(amount) AS revenue, count(*) AS purchase_count, count(DISTINCT user_id) AS buyers
      FROM b GROUP BY 1)
SELECT product_id, revenue, purchase_count, buyers,
       {pct_sql('CAST(revenue * 100 AS HUGEINT)', '(SELECT CAST(sum(amount) * 100 AS HUGEINT) FROM b)')} AS pct_of_revenue
FROM p ORDER BY revenue DESC, product_id LIMIT 10"""
)

CONVERSION_BY_WEEKDAY_SQL = with_star(
    f""", d AS (SELECT CAST(dayofweek(timestamp) + 1 AS INTEGER) AS day_of_week,
              count(DISTINCT user_id) FILTER (WHERE event_type = 'product_view') AS v,
              count(DISTINCT user_id) FILTER (WHERE event_type = 'add_to_cart') AS c,
              count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS p,
              sum(amount) FILTER (WHERE event_type = 'purchase' AND amount > 0) AS rev,
              count(*) FILTER (WHERE event_type = 'purchase' AND amount > 0) AS orders
       FROM fact WHERE timestamp IS NOT NULL GROUP BY 1)
SELECT day_of_week, v AS users_who_viewed, c AS users_who_carted, p AS users_who_purchased,
       {pct_sql('c', 'v')} AS view_to_cart_pct, {pct_sql('p', 'c')} AS cart_to_purchase_pct,
       {pct_sql('p', 'v')} AS overall_conversion_pct, {money_mean_sql('rev', 'orders')} AS avg_order_value FROM d"""
)
