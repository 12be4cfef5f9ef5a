"""Jobs that decide which landed rows may go on, and keep what they hold back.

Paths are arguments; each table is replaced whole, so a job can be run again after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators import batch_gate, events_once
from eventmart.operators.clean import clean
from eventmart.sources.landing import read_bronze
from eventmart.sources.layers import write_partitions


def store_events_once(spark: SparkSession, bronze_path: str, events_path: str, quarantine_path: str) -> DataFrame:
    """Write one row per real event, and the rejected bronze rows as landed with the rule they fail."""
    unified = events_once.unify(read_bronze(spark, bronze_path))
    events_once.rejected_as_landed(unified).write.mode("overwrite").option("compression", "zstd").parquet(quarantine_path)
    events_once.merge_copies(unified).write.mode("overwrite").option("compression", "zstd").parquet(events_path)
    return spark.read.parquet(events_path)


def publish_good_batches(
    spark: SparkSession, bronze_path: str, feed_files: DataFrame, short: DataFrame, limits: DataFrame, root: str
) -> DataFrame:
    """Let each landed batch into silver unless it breaches a limit of severity ``fail``.

    Writes below ``root``: ``alerts``, one row per breached metric and batch; ``silver``, the cleaned
    rows of published batches; ``quarantine``, the bronze rows of held ones. Batches are judged from
    stored bronze before any of their rows are published. Returns one row per batch of ``feed_files``.
    """
    bronze = read_bronze(spark, bronze_path)
    batch_gate.batch_metrics(bronze, feed_files, short).write.mode("overwrite").parquet(f"{root}/metrics")
    metrics = spark.read.parquet(f"{root}/metrics")
    batch_gate.breaches(metrics, limits).write.mode("overwrite").parquet(f"{root}/alerts")
    judged = batch_gate.verdicts(metrics, spark.read.parquet(f"{root}/alerts"))

    # One date per nightly batch, so the list is bounded by the calendar and prunes partitions.
    held = [r["batch_date"] for r in judged.where("status = 'held'").select("batch_date").collect()]
    good, bad = bronze.where(~F.col("ingestion_date").isin(held)), bronze.where(F.col("ingestion_date").isin(held))
    for name, rows in (("silver", clean(good)), ("quarantine", bad)):
        write_partitions(rows, f"{root}/{name}", "ingestion_date", "overwrite")
    silver = spark.read.schema(clean(good).schema).parquet(f"{root}/silver")
    published = silver.groupBy(F.col("ingestion_date").alias("batch_date")).agg(F.count(F.lit(1)).alias("published_rows"))
    return judged.join(published, "batch_date", "left").select(
        "batch_date",
        "landed_rows",
        "rejected_rows",
        F.coalesce("published_rows", F.lit(0)).alias("published_rows"),
        "status",
        "breached",
    )
