"""Dashboard figures with subtotals, and figures as they stood after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.calendar import event_date
from eventmart.functions.ratios import half_up_pct, pct_sql
from eventmart.operators.star import with_star
from eventmart.schema import MONEY_SUM_TYPE, PURCHASE


def channel_kpi_cube(silver: DataFrame) -> DataFrame:
    """Daily figures per sending channel (``channel``), per date, per channel and over everything.

    Users, sessions and buyers are counted afresh at every level, since they cannot be added up:
    each level is its own chain of grouped sums from session to user to output row, and all levels
    start from rows that are combined per date, channel and session once.
    """
    purchase = F.col("event_type") == PURCHASE
    rows = silver.where("timestamp IS NOT NULL").withColumn("date", event_date("timestamp"))
    totals = lambda: [F.sum(c).alias(c) for c in ("events", "purchases")] + [F.sum("revenue").cast(MONEY_SUM_TYPE).alias("revenue")]
    finest = rows.groupBy("date", "channel", "user_id", "session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(purchase, 1)).alias("purchases"),
        F.sum(F.when(purchase, F.col("amount"))).cast(MONEY_SUM_TYPE).alias("revenue"),
    )
    person = [F.col("user_id"), F.col("session_id")]
    date, channel = F.col("date"), F.col("channel")
    levels = [[date, channel, *person], [date, *person], [channel, *person], person]
    per_session = finest.groupingSets(levels, date, channel, *person).agg(F.grouping_id().alias("level"), *totals())
    per_user = per_session.groupBy("level", "date", "channel", "user_id").agg(F.count("session_id").alias("sessions"), *totals())
    cells = per_user.groupBy("level", "date", "channel").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("sessions").alias("sessions"),
        *totals(),
        F.count(F.when(F.col("purchases") > 0, 1)).alias("buyers"),
    )
    return cells.select(
        "date",
        "channel",
        "active_users",
        "sessions",
        "events",
        "purchases",
        F.coalesce("revenue", F.lit(0).cast(MONEY_SUM_TYPE)).alias("revenue"),
        "buyers",
        half_up_pct("buyers", "active_users").alias("conversion_pct"),
    )


def revenue_restatements(silver: DataFrame) -> DataFrame:
    """Per event date and batch: rows the batch added, and the date's events and revenue known by then.

    The running sums go over one row per batch, so a window holds no more rows than the calendar has days.
    """
    dated = silver.where("timestamp IS NOT NULL").withColumn("date", event_date("timestamp"))
    added = dated.groupBy("date", "ingestion_date").agg(
        F.count(F.lit(1)).alias("new_events"),
        F.sum(F.when(F.col("event_type") == PURCHASE, F.col("amount"))).cast(MONEY_SUM_TYPE).alias("revenue"),
    )
    whole = Window.partitionBy("date")
    so_far = whole.orderBy("ingestion_date").rowsBetween(Window.unboundedPreceding, 0)
    events = F.sum("new_events").over(so_far)
    return added.select(
        "date",
        "ingestion_date",
        "new_events",
        events.alias("events_to_date"),
        F.coalesce(F.sum("revenue").over(so_far), F.lit(0)).cast(MONEY_SUM_TYPE).alias("revenue_to_date"),
        half_up_pct(events, F.sum("new_events").over(whole)).alias("pct_of_final"),
    )


# Reference SQL (DuckDB) over the delivery-log tables.
_BUYERS = "count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase')"
CHANNEL_KPI_CUBE_SQL = with_star(
    f""", t AS (SELECT silver.*, CAST(timestamp AS DATE) AS date, f.source_system AS channel
       FROM silver JOIN (SELECT DISTINCT file_name, source_system FROM feed_files) f ON f.file_name = source_file
       WHERE timestamp IS NOT NULL)
SELECT date, channel, count(DISTINCT user_id) AS active_users,
       count(DISTINCT (session_id, user_id)) FILTER (WHERE session_id IS NOT NULL) AS sessions, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS revenue, {_BUYERS} AS buyers,
       {pct_sql(_BUYERS, "count(DISTINCT user_id)")} AS conversion_pct
FROM t GROUP BY GROUPING SETS ((date, channel), (date), (channel), ()) HAVING count(*) > 0"""
)
REVENUE_RESTATEMENTS_SQL = with_star(
    f""", d AS (SELECT CAST(timestamp AS DATE) AS date, ingestion_date, count(*) AS new_events,
              coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS revenue
       FROM silver WHERE timestamp IS NOT NULL GROUP BY ALL),
r AS (SELECT a.date, a.ingestion_date, a.new_events, sum(b.new_events) AS events_to_date, sum(b.revenue) AS revenue_to_date
      FROM d a JOIN d b ON b.date = a.date AND b.ingestion_date <= a.ingestion_date GROUP BY ALL)
SELECT r.*, {pct_sql("events_to_date", "total")} AS pct_of_final
FROM r JOIN (SELECT date, sum(new_events) AS total FROM d GROUP BY 1) USING (date)"""
)
