"""Audits of the deliveries themselves: line counts, replays, repeated lines and lateness.

These read the delivery log (``feed_files``, ``feed_lines``) and the layers built from it.
Everything is grouped aggregation; content comparison between deliveries is exact (no
hashing), and no pairs of deliveries or lines are ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.calendar import event_date
from eventmart.functions.parsing import parse_timestamp
from eventmart.operators.clean import rejected_condition
from eventmart.operators.quality import _LATE_CTES, _REJECT_RULE_SQL
from eventmart.operators.star import with_star
from eventmart.schema import RAW_FIELDS


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def feed_file_audit(feed_files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Per delivered file: landed lines against the sender's declared count."""
    landed = feed_lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("landed_rows"))
    out = feed_files.join(landed, "file_id", "left").withColumn("landed_rows", F.coalesce("landed_rows", F.lit(0)).cast("bigint"))
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("landed_rows") < F.col("declared_rows"), F.lit("short"))
        .when(F.col("landed_rows") > F.col("declared_rows"), F.lit("extra"))
        .otherwise(F.lit("ok"))
    )
    return out.select("file_id", "file_name", "batch_date", "declared_rows", "landed_rows", status.alias("status"))


def replayed_files(feed_files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """File names delivered more than once, and whether every delivery held the same lines.

    Two deliveries hold the same content when each distinct line (line number and the seven
    fields, NULL equal to NULL) occurs equally often in every delivery of that name. That
    is checked with grouped counts per (name, line, delivery), never by pairing deliveries.
    """
    deliveries = feed_files.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("file_id").alias("first_file_id"),
        F.max("file_id").alias("last_file_id"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count_distinct("batch_date").alias("batch_dates"),
    ).where(F.col("deliveries") >= 2)
    names = feed_files.select("file_id", "file_name").join(deliveries.select("file_name"), "file_name", "left_semi")
    line = ["line_no", *RAW_FIELDS]
    per_delivery = feed_lines.join(names, "file_id").groupBy("file_name", *line, "file_id").agg(F.count(F.lit(1)).alias("_n"))
    per_line = per_delivery.groupBy("file_name", *line).agg(
        F.count(F.lit(1)).alias("_holders"), F.min("_n").alias("_lo"), F.max("_n").alias("_hi")
    )
    per_name = per_line.join(deliveries.select("file_name", "deliveries"), "file_name").groupBy("file_name").agg(
        F.min(((F.col("_holders") == F.col("deliveries")) & (F.col("_lo") == F.col("_hi"))).cast("int")).alias("_same")
    )
    out = deliveries.join(per_name, "file_name", "left")
    return out.select(
        "file_name",
        "deliveries",
        "first_file_id",
        "last_file_id",
        F.col("first_received_at").cast("timestamp_ntz").alias("first_received_at"),
        F.col("last_received_at").cast("timestamp_ntz").alias("last_received_at"),
        "batch_dates",
        # A name whose deliveries are all empty holds the same (empty) content.
        F.coalesce(F.col("_same") == 1, F.lit(True)).alias("same_content"),
    )


def duplicate_event_report(feed_lines: DataFrame) -> DataFrame:
    """Groups of two or more raw lines equal in all seven fields, with copy and file counts.

    Fields compare exactly as sent (empty text and NULL differ); nothing is removed. Lines go to
    the task of their group once, before they are counted, so that no task holds the distinct
    lines of all the files it reads.
    """
    per_file = feed_lines.repartition(*RAW_FIELDS).groupBy(*RAW_FIELDS, "file_id").agg(F.count(F.lit(1)).alias("_n"))
    groups = per_file.groupBy(*RAW_FIELDS).agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("files"))
    return groups.where(F.col("copies") >= 2).select(*RAW_FIELDS, F.col("copies").cast("bigint"), F.col("files").cast("bigint"))


def batch_lateness(silver: DataFrame) -> DataFrame:
    """Silver rows per batch date by whole days between the event date and the batch date."""
    lateness = F.datediff("ingestion_date", event_date("timestamp")).cast("int")
    return silver.groupBy("ingestion_date", lateness.alias("lateness_days")).agg(F.count(F.lit(1)).alias("rows")).orderBy(
        "ingestion_date", "lateness_days"
    )


def batch_quality_summary(feed_files: DataFrame, bronze: DataFrame, late: DataFrame) -> DataFrame:
    """One line per batch: deliveries, landed, rejected and kept rows, unparseable times, late rows."""
    batches = feed_files.groupBy(F.col("batch_date")).agg(F.count(F.lit(1)).alias("deliveries"))
    rejected = rejected_condition()
    landed = bronze.groupBy(F.col("ingestion_date").alias("batch_date")).agg(
        F.count(F.lit(1)).alias("landed_rows"),
        _count_if(rejected).alias("rejected_rows"),
        _count_if(~rejected & parse_timestamp("Timestamp").isNull()).alias("unparseable_times"),
    )
    lates = late.select(F.col("ingestion_date").alias("batch_date"), "late_rows")
    out = batches.join(landed, "batch_date", "left").join(lates, "batch_date", "left")
    zero = F.lit(0)
    return out.select(
        "batch_date",
        "deliveries",
        F.coalesce("landed_rows", zero).cast("bigint").alias("landed_rows"),
        F.coalesce("rejected_rows", zero).cast("bigint").alias("rejected_rows"),
        (F.coalesce("landed_rows", zero) - F.coalesce("rejected_rows", zero)).cast("bigint").alias("silver_rows"),
        F.coalesce("unparseable_times", zero).cast("bigint").alias("unparseable_times"),
        F.coalesce("late_rows", zero).cast("bigint").alias("late_rows"),
    ).orderBy("batch_date")


# Reference SQL (DuckDB) over the delivery-log tables ---------------------------------------

FEED_FILE_AUDIT_SQL = """SELECT f.file_id, f.file_name, f.batch_date, f.declared_rows, coalesce(l.n, 0) AS landed_rows,
       CASE WHEN f.declared_rows IS NULL THEN 'undeclared' WHEN coalesce(l.n, 0) < f.declared_rows THEN 'short'
            WHEN coalesce(l.n, 0) > f.declared_rows THEN 'extra' ELSE 'ok' END AS status
FROM feed_files f LEFT JOIN (SELECT file_id, count(*) AS n FROM feed_lines GROUP BY 1) l USING (file_id)"""

REPLAYED_FILES_SQL = """WITH d AS (SELECT file_name, count(*) AS deliveries, min(file_id) AS first_file_id, max(file_id) AS last_file_id,
              min(received_at) AS first_received_at, max(received_at) AS last_received_at,
              count(DISTINCT batch_date) AS batch_dates FROM feed_files GROUP BY 1 HAVING count(*) >= 2),
c AS (SELECT f.file_name, f.file_id, l.line_no, l.UserID, l.SessionID, l.Timestamp, l.EventType, l.ProductID, l.Amount,
             l.Outcome, count(*) AS n
      FROM feed_lines l JOIN feed_files f USING (file_id) WHERE f.file_name IN (SELECT file_name FROM d)
      GROUP BY ALL),
k AS (SELECT file_name, line_no, UserID, SessionID, Timestamp, EventType, ProductID, Amount, Outcome,
             count(*) AS holders, min(n) AS lo, max(n) AS hi FROM c GROUP BY ALL),
s AS (SELECT k.file_name, bool_and(k.holders = d.deliveries AND k.lo = k.hi) AS same FROM k JOIN d USING (file_name) GROUP BY 1)
SELECT d.file_name, d.deliveries, d.first_file_id, d.last_file_id, d.first_received_at, d.last_received_at, d.batch_dates,
       coalesce(s.same, true) AS same_content FROM d LEFT JOIN s USING (file_name)"""

DUPLICATE_EVENT_REPORT_SQL = """SELECT UserID, SessionID, Timestamp, EventType, ProductID, Amount, Outcome, count(*) AS copies,
       count(DISTINCT file_id) AS files
FROM feed_lines GROUP BY ALL HAVING count(*) >= 2"""

BATCH_LATENESS_SQL = with_star(
    """SELECT ingestion_date, CAST(datediff('day', CAST(timestamp AS DATE), ingestion_date) AS INTEGER) AS lateness_days,
       count(*) AS rows FROM silver GROUP BY 1, 2"""
)

BATCH_QUALITY_SUMMARY_SQL = with_star(
    _LATE_CTES
    + f""", d AS (SELECT batch_date, count(*) AS deliveries FROM feed_files GROUP BY 1),
b AS (SELECT ingestion_date AS batch_date, count(*) AS landed_rows,
             count(*) FILTER (WHERE ({_REJECT_RULE_SQL}) IS NOT NULL) AS rejected_rows FROM bronze GROUP BY 1),
s AS (SELECT ingestion_date AS batch_date, count(*) FILTER (WHERE timestamp IS NULL) AS unparseable_times FROM silver GROUP BY 1)
SELECT d.batch_date, d.deliveries, coalesce(b.landed_rows, 0) AS landed_rows, coalesce(b.rejected_rows, 0) AS rejected_rows,
       coalesce(b.landed_rows, 0) - coalesce(b.rejected_rows, 0) AS silver_rows,
       coalesce(s.unparseable_times, 0) AS unparseable_times, coalesce(late.n, 0) AS late_rows
FROM d LEFT JOIN b USING (batch_date) LEFT JOIN s USING (batch_date) LEFT JOIN late ON late.ingestion_date = d.batch_date"""
)
