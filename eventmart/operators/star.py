"""The gold star schema: five dimensions and the events fact, built from silver rows.

Every builder is a lazy DataFrame function; only ``gold_publish`` in ``plans`` writes.
Dimensions are grouped aggregates (partially aggregated before the shuffle, so a hot user
or product does not overload one task). The fact's ids come from a range-partitioned
numbering rather than one global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.calendar import day_of_week, is_weekend
from eventmart.operators.numbering import number_rows
from eventmart.schema import FACT_ORDER


def dim_users(silver: DataFrame) -> DataFrame:
    """One row per user: first and last parsed time, and the count of rows that carry a session."""
    return silver.groupBy("user_id").agg(
        F.min("timestamp").alias("first_seen_date"),
        F.max("timestamp").alias("last_seen_date"),
        F.count("session_id").alias("total_events"),
    )


def dim_sessions(silver: DataFrame) -> DataFrame:
    """One row per (session, user) pair; rows without a session form one group per user."""
    return silver.groupBy("session_id", "user_id").agg(
        F.min("timestamp").alias("session_start_time"),
        F.max("timestamp").alias("session_end_time"),
        F.count(F.lit(1)).alias("session_event_count"),
    )


def dim_products(silver: DataFrame) -> DataFrame:
    """Every distinct non-NULL product code from any event type, compared exactly."""
    return silver.where(F.col("product_id").isNotNull()).select("product_id").distinct()


def dim_event_types(silver: DataFrame) -> DataFrame:
    """Every distinct observed event type, unknown types included."""
    return silver.select("event_type").distinct()


def dim_time(silver: DataFrame) -> DataFrame:
    """Calendar parts per distinct instant; unparseable times give one row with NULL parts."""
    ts = F.col("timestamp")
    return (
        silver.select("timestamp")
        .distinct()
        .select(
            "timestamp",
            F.year(ts).alias("year"),
            F.month(ts).alias("month"),
            F.dayofmonth(ts).alias("day_of_month"),
            day_of_week(ts).alias("day_of_week"),
            is_weekend(ts).alias("is_weekend"),
        )
    )


def fact_rows(silver: DataFrame) -> DataFrame:
    """The fact's rows and columns without ``event_id``.

    Reports that never look at ids read this, which skips the numbering entirely. Their
    event order, where they need one, is the fact order restricted to one user or session.
    """
    return silver.select("user_id", "session_id", "product_id", "event_type", "amount", "outcome", "timestamp")


def fact_events(silver: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Every silver row with ``event_id`` 1..N, gap-free, in time order.

    Order: timestamp, user, session, type, product, amount, outcome; ascending, NULLs first,
    text by code point. Rows equal in all of these are interchangeable.
    """
    numbered = number_rows(fact_rows(silver), FACT_ORDER, "event_id", 1, num_partitions)
    return numbered.select("event_id", "user_id", "session_id", "product_id", "event_type", "amount", "outcome", "timestamp")


def dimensions(silver: DataFrame) -> dict[str, DataFrame]:
    """The five dimensions by their published names."""
    return {
        "users": dim_users(silver),
        "sessions": dim_sessions(silver),
        "products": dim_products(silver),
        "event_types": dim_event_types(silver),
        "time": dim_time(silver),
    }


def build_star(silver: DataFrame, num_partitions: int | None = None) -> dict[str, DataFrame]:
    """All six gold tables by their published names."""
    return dimensions(silver) | {"events": fact_events(silver, num_partitions)}


def gold_summary(star: dict[str, DataFrame]) -> DataFrame:
    """Row count per gold table as ``(table_name, row_count)``, six rows, zero counts included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in star.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB): the fact as a common table expression over silver.
FACT_SQL = """
fact AS (
  SELECT row_number() OVER (ORDER BY timestamp ASC NULLS FIRST, user_id ASC NULLS FIRST,
           session_id ASC NULLS FIRST, event_type ASC NULLS FIRST, product_id ASC NULLS FIRST,
           amount ASC NULLS FIRST, outcome ASC NULLS FIRST) AS event_id,
         user_id, session_id, product_id, event_type, amount, outcome, timestamp
  FROM silver
)"""


def with_star(select_sql: str) -> str:
    """A reference query over the ``bronze``, ``silver`` and ``fact`` expressions."""
    from eventmart.operators.clean import SILVER_FROM_FEED_SQL

    return "WITH" + SILVER_FROM_FEED_SQL + "," + FACT_SQL + "\n" + select_sql


DIM_USERS_SQL = with_star(
    """SELECT user_id, min(timestamp) AS first_seen_date, max(timestamp) AS last_seen_date,
       count(session_id) AS total_events FROM silver GROUP BY user_id"""
)
DIM_SESSIONS_SQL = with_star(
    """SELECT session_id, user_id, min(timestamp) AS session_start_time, max(timestamp) AS session_end_time,
       count(*) AS session_event_count FROM silver GROUP BY session_id, user_id"""
)
DIM_PRODUCTS_SQL = with_star("SELECT DISTINCT product_id FROM silver WHERE product_id IS NOT NULL")
DIM_EVENT_TYPES_SQL = with_star("SELECT DISTINCT event_type FROM silver")
DIM_TIME_SQL = with_star(
    """SELECT timestamp, CAST(year(timestamp) AS INTEGER) AS year, CAST(month(timestamp) AS INTEGER) AS month,
       CAST(day(timestamp) AS INTEGER) AS day_of_month, CAST(dayofweek(timestamp) + 1 AS INTEGER) AS day_of_week,
       CASE WHEN dayofweek(timestamp) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
       FROM (SELECT DISTINCT timestamp FROM silver)"""
)
FACT_EVENTS_SQL = with_star("SELECT * FROM fact")
