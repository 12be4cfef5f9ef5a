"""Live aggregates over a silver stream: hourly counts, daily users and daily revenue.

Event time is wall-clock text without a zone; the watermark needs an instant, so the
wall-clock value is mapped to the instant with the same UTC reading. Hour and day windows
on that instant are exactly the wall-clock hours and dates. State is kept for 21 days of
event time, so late app events are still counted.

The aggregates run in update mode into a change log: each micro-batch appends the new
values of the keys it changed, tagged with the batch id, and ``latest`` reads the newest
value per key. A re-run batch writes the same rows again, which ``latest`` absorbs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmart.schema import MONEY_SUM_TYPE, PURCHASE

DEFAULT_SINCE = dt.datetime(2026, 3, 1)
LATENESS = "21 days"


def _instant(ts: str = "timestamp"):
    """The instant at which a clock in UTC shows ``ts``, to the second, in any session time zone."""
    days = F.unix_date(F.to_date(ts)).cast("long")
    return F.timestamp_seconds(days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))


def _hour(ts: str = "timestamp"):
    """The start of the wall-clock hour, without a time zone."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts))


def timed_events(silver: DataFrame, since=DEFAULT_SINCE, lateness: str = LATENESS) -> DataFrame:
    """Rows with a time at or after ``since`` (older device-clock resets are left out), watermarked."""
    rows = silver.where(F.col("timestamp").isNotNull() & (F.col("timestamp") >= F.lit(since).cast("timestamp_ntz")))
    return rows.withColumn("_event_time", _instant()).withWatermark("_event_time", lateness)


def hourly_event_counts(silver: DataFrame, since=DEFAULT_SINCE, lateness: str = LATENESS) -> DataFrame:
    """Events per wall-clock hour and event type."""
    rows = timed_events(silver, since, lateness)
    return rows.groupBy(
        F.window("_event_time", "1 hour"), _hour().alias("window_start"), "event_type"
    ).agg(F.count(F.lit(1)).alias("events"))


def daily_user_events(silver: DataFrame, since=DEFAULT_SINCE, lateness: str = LATENESS) -> DataFrame:
    """Events per (date, user); the keys themselves are the per-day user state."""
    rows = timed_events(silver, since, lateness)
    return rows.groupBy(F.window("_event_time", "1 day"), F.to_date("timestamp").alias("date"), "user_id").agg(
        F.count(F.lit(1)).alias("events")
    )


def daily_revenue_parts(silver: DataFrame, since=DEFAULT_SINCE, lateness: str = LATENESS) -> DataFrame:
    """Purchases and positive revenue per date."""
    rows = timed_events(silver, since, lateness).where(F.col("event_type") == PURCHASE)
    return rows.groupBy(F.window("_event_time", "1 day"), F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))).cast(MONEY_SUM_TYPE), F.lit(0).cast(MONEY_SUM_TYPE)).alias(
            "revenue"
        ),
    )


def start_change_log(
    aggregate: DataFrame, log_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run an aggregate in update mode, appending each batch's changed keys to ``log_path``."""

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.drop("window").withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(log_path)

    writer = aggregate.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def finish(query: StreamingQuery) -> None:
    """Wait for a stream that ends by itself; raise RuntimeError if rows came too late to be counted."""
    query.awaitTermination()
    late = sum(state.numRowsDroppedByWatermark for p in query.recentProgress for state in p.stateOperators)
    if late:
        raise RuntimeError(f"{late} rows arrived later than the allowed lateness and were not counted")


def latest(spark: SparkSession, log_path: str, keys: list[str]) -> DataFrame:
    """The newest value of every key in a change log (the live table)."""
    log = spark.read.parquet(log_path)
    values = [c for c in log.columns if c not in keys and c != "_batch"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def hourly_counts_table(spark: SparkSession, log_path: str) -> DataFrame:
    rows = latest(spark, log_path, ["window_start", "event_type"])
    return rows.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "event_type",
        F.col("events").cast("bigint"),
    )


def daily_users_table(spark: SparkSession, log_path: str) -> DataFrame:
    rows = latest(spark, log_path, ["date", "user_id"])
    return rows.groupBy("date").agg(F.count(F.lit(1)).alias("unique_users"), F.sum("events").cast("bigint").alias("events"))


def daily_revenue_table(spark: SparkSession, log_path: str) -> DataFrame:
    rows = latest(spark, log_path, ["date"])
    return rows.select("date", F.col("purchases").cast("bigint"), F.col("revenue").cast(MONEY_SUM_TYPE))


# Reference SQL (DuckDB): the live tables equal these batch answers once the stream is consumed.

_SINCE_FILTER = "timestamp IS NOT NULL AND timestamp >= TIMESTAMP '2026-03-01 00:00:00'"


def _with_silver(select_sql: str) -> str:
    from eventmart.operators.star import with_star

    return with_star(select_sql)


HOURLY_EVENT_COUNTS_SQL = _with_silver(
    f"""SELECT date_trunc('hour', timestamp) AS window_start, date_trunc('hour', timestamp) + INTERVAL 1 HOUR AS window_end,
       event_type, count(*) AS events FROM silver WHERE {_SINCE_FILTER} GROUP BY 1, 2, 3"""
)

DAILY_ACTIVE_USERS_SQL = _with_silver(
    f"""SELECT CAST(timestamp AS DATE) AS date, count(DISTINCT user_id) AS unique_users, count(*) AS events
FROM silver WHERE {_SINCE_FILTER} GROUP BY 1"""
)

DAILY_REVENUE_SQL = _with_silver(
    f"""SELECT CAST(timestamp AS DATE) AS date, count(*) AS purchases,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(28, 2)) AS revenue
FROM silver WHERE {_SINCE_FILTER} AND event_type = 'purchase' GROUP BY 1"""
)
