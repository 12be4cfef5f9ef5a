"""Judging landed batches: each batch's own quality metrics against the configured limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.parsing import parse_amount, parse_timestamp
from eventmart.operators.clean import SILVER_FROM_FEED_SQL, rejected_condition
from eventmart.schema import PURCHASE, RAW_FIELDS

METRICS = [
    "reject_rate",
    "unparseable_time_rate",
    "unusable_amount_rate",
    "duplicate_line_rate",
    "short_file_count",
    "null_session_rate",
]


def batch_metrics(bronze: DataFrame, feed_files: DataFrame, short: DataFrame) -> DataFrame:
    """One row per batch of ``feed_files``: landed and rejected rows and each metric of ``METRICS``.

    Rows are first counted per distinct line, so repeated lines are combined before the shuffle and
    the distinct lines need no pass of their own. ``short`` holds the deliveries with missing lines.
    A rate without rows to divide by is NULL.
    """
    lines = bronze.groupBy("ingestion_date", *RAW_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    kept, purchase = ~rejected_condition(), F.col("EventType").eqNullSafe(PURCHASE)
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0))
    per_batch = lines.groupBy(F.col("ingestion_date").alias("batch_date")).agg(
        F.sum("copies").alias("landed_rows"),
        F.count(F.lit(1)).alias("lines"),
        total(~kept).alias("rejected_rows"),
        total(kept).alias("kept"),
        total(kept & parse_timestamp("Timestamp").isNull()).alias("timeless"),
        total(kept & purchase).alias("purchases"),
        total(kept & purchase & parse_amount("Amount").isNull()).alias("worthless"),
        total(kept & F.col("SessionID").isNull()).alias("sessionless"),
    )
    missing = short.groupBy("batch_date").agg(F.count(F.lit(1)).alias("short_files"))
    batches = feed_files.select("batch_date").distinct()
    rate = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))
    return batches.join(per_batch, "batch_date", "left").join(missing, "batch_date", "left").select(
        "batch_date",
        F.coalesce("landed_rows", F.lit(0)).alias("landed_rows"),
        F.coalesce("rejected_rows", F.lit(0)).alias("rejected_rows"),
        rate("rejected_rows", "landed_rows").alias("reject_rate"),
        rate("timeless", "kept").alias("unparseable_time_rate"),
        rate("worthless", "purchases").alias("unusable_amount_rate"),
        F.try_divide((F.col("landed_rows") - F.col("lines")).cast("double"), F.col("landed_rows").cast("double")).alias("duplicate_line_rate"),
        F.coalesce("short_files", F.lit(0)).cast("double").alias("short_file_count"),
        rate("sessionless", "kept").alias("null_session_rate"),
    )


def breaches(metrics: DataFrame, limits: DataFrame) -> DataFrame:
    """One row per batch and metric above its limit: (batch_date, metric, value, limit_value, severity).

    A missing value or limit is never breached; limits of other metrics are ignored.
    """
    values = metrics.unpivot("batch_date", METRICS, "metric", "value")
    above = (F.col("value") > F.col("limit_value")) & ~F.isnan("limit_value")
    return values.join(limits, "metric").where(above).select("batch_date", "metric", "value", "limit_value", "severity")


def verdicts(metrics: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per batch whether it is published or held, and the names of all its breached metrics."""
    named = alerts.groupBy("batch_date").agg(
        F.array_join(F.array_sort(F.collect_set("metric")), ",").alias("breached"),
        F.max(F.col("severity") == "fail").alias("failed"),
    )
    held = F.coalesce("failed", F.lit(False))
    return metrics.join(named, "batch_date", "left").select(
        "batch_date",
        "landed_rows",
        "rejected_rows",
        F.when(held, "held").otherwise("published").alias("status"),
        F.coalesce("breached", F.lit("")).alias("breached"),
    )


# Reference SQL (DuckDB) over the delivery-log tables.
BATCH_GATE_SQL = (
    "WITH"
    + SILVER_FROM_FEED_SQL
    + """,
landed AS (
  SELECT ingestion_date AS d, count(*) AS n,
         count(DISTINCT (UserID, SessionID, Timestamp, EventType, ProductID, Amount, Outcome)) AS lines
  FROM bronze GROUP BY 1
),
kept AS (
  SELECT ingestion_date AS d, count(*) AS n, count(*) FILTER (WHERE timestamp IS NULL) AS timeless,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         count(*) FILTER (WHERE event_type = 'purchase' AND amount IS NULL) AS worthless,
         count(*) FILTER (WHERE session_id IS NULL) AS sessionless
  FROM silver GROUP BY 1
),
short AS (
  SELECT batch_date AS d, count(*) AS n
  FROM feed_files f LEFT JOIN (SELECT file_id, count(*) AS lines FROM feed_lines GROUP BY 1) l ON l.file_id = f.file_id
  WHERE coalesce(lines, 0) < declared_rows GROUP BY 1
),
batch AS (
  SELECT b.d, coalesce(landed.n, 0) AS landed, coalesce(kept.n, 0) AS kept, coalesce(short.n, 0) AS short_files,
         landed.lines, timeless, purchases, worthless, sessionless
  FROM (SELECT DISTINCT batch_date AS d FROM feed_files) b
  LEFT JOIN landed ON landed.d = b.d LEFT JOIN kept ON kept.d = b.d LEFT JOIN short ON short.d = b.d
),
metric AS (
  SELECT d, 'reject_rate' AS metric, (landed - kept) / nullif(landed, 0)::DOUBLE AS value FROM batch
  UNION ALL SELECT d, 'unparseable_time_rate', timeless / nullif(kept, 0)::DOUBLE FROM batch
  UNION ALL SELECT d, 'unusable_amount_rate', worthless / nullif(purchases, 0)::DOUBLE FROM batch
  UNION ALL SELECT d, 'duplicate_line_rate', (landed - lines) / nullif(landed, 0)::DOUBLE FROM batch
  UNION ALL SELECT d, 'short_file_count', short_files::DOUBLE FROM batch
  UNION ALL SELECT d, 'null_session_rate', sessionless / nullif(kept, 0)::DOUBLE FROM batch
),
breach AS (
  SELECT d, string_agg(metric, ',' ORDER BY metric) AS names, bool_or(severity = 'fail') AS failed
  FROM metric JOIN quality_limits USING (metric)
  WHERE value > limit_value AND NOT isnan(limit_value) GROUP BY 1
)
SELECT batch.d AS batch_date, landed AS landed_rows, landed - kept AS rejected_rows,
       CASE WHEN coalesce(failed, false) THEN 0 ELSE kept END AS published_rows,
       CASE WHEN coalesce(failed, false) THEN 'held' ELSE 'published' END AS status, coalesce(names, '') AS breached
FROM batch LEFT JOIN breach ON breach.d = batch.d"""
)
