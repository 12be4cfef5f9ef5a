"""Sessions rebuilt from pauses in each user's activity, compared with the session ids that were sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.operators.components import staged
from eventmart.operators.numbering import number_rows, previous_row, running_total
from eventmart.operators.star import with_star


def gap_sessions(fact: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """One row per run of a user's events without a pause longer than ``gap``.

    All rows are sorted over balanced ranges by user and time, and each is compared with the row
    before it, across range borders too, so a user with very many events is spread over tasks.
    ``sent_ids`` counts the session ids that were sent within the run, ``reused_ids`` those of them
    that also stand in another run.
    """
    rows = fact.where("timestamp IS NOT NULL").select("user_id", "timestamp", "session_id")
    sorted_rows = number_rows(rows, ["user_id", "timestamp", "session_id"], "place", keep_ranges=True)
    paired = previous_row(sorted_rows, ["user_id", "timestamp"], "previous")
    goes_on = F.col("user_id").eqNullSafe(F.col("previous.user_id")) & (
        F.col("timestamp") <= F.col("previous.timestamp") + F.expr(f"INTERVAL {gap}")
    )
    starts = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    numbered = running_total(paired, starts, "run")

    per_id = numbered.groupBy("run", "user_id", "session_id").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("events")
    )
    per_id = staged(per_id, "gap-sessions")
    reused = per_id.where("session_id IS NOT NULL").groupBy("session_id").agg(F.count(F.lit(1)).alias("runs")).where("runs > 1")
    runs = per_id.join(reused, "session_id", "left").groupBy("run", "user_id").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("events").alias("events"),
        F.count("session_id").alias("sent_ids"),
        F.count("runs").alias("reused_ids"),
    )
    same = (F.col("sent_ids") == 1) & (F.col("reused_ids") == 0)
    return runs.drop("run").withColumn("same_as_sent", same)


# Reference SQL (DuckDB) over the delivery-log tables.
GAP_SESSIONS_SQL = with_star(
    """, t AS (SELECT user_id, session_id, timestamp,
               timestamp <= lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) + INTERVAL 30 MINUTE AS goes_on
        FROM silver WHERE timestamp IS NOT NULL),
r AS (SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER
          (PARTITION BY user_id ORDER BY timestamp, goes_on NULLS FIRST ROWS UNBOUNDED PRECEDING) AS run FROM t),
s AS (SELECT session_id, count(DISTINCT (user_id, run)) AS runs FROM r WHERE session_id IS NOT NULL GROUP BY 1)
SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS events,
       count(DISTINCT session_id) AS sent_ids, count(DISTINCT session_id) FILTER (WHERE runs > 1) AS reused_ids,
       count(DISTINCT session_id) = 1 AND count(DISTINCT session_id) FILTER (WHERE runs > 1) = 0 AS same_as_sent
FROM r LEFT JOIN s USING (session_id) GROUP BY user_id, run"""
)
