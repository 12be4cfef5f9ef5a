"""Continuous landing of delivered CSV files into bronze, and continuous silver cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventmart.operators.clean import clean
from eventmart.schema import BRONZE_SCHEMA
from eventmart.sources.landing import csv_reader, with_landing_audit


def landing_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze rows of every delivery file that appears below ``landing_root``.

    Files are picked up once each, oldest first; a re-delivered file name sits in its own
    delivery folder and is a new file, so it lands again.
    """
    reader = csv_reader(spark, streaming=True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_landing_audit(reader.csv(landing_root))


def bronze_stream(spark: SparkSession, bronze_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze rows as they land, read from the partitioned bronze table as a stream."""
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(bronze_path)


def silver_stream(bronze: DataFrame) -> DataFrame:
    """The silver rules and typing applied row by row to a bronze stream (no state needed)."""
    return clean(bronze)


def start_partitioned_sink(
    stream: DataFrame, path: str, checkpoint: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table partitioned by ``ingestion_date``, exactly once.

    The file sink commits each micro-batch in its own log, and readers of ``path`` see only
    committed files, so a restart from ``checkpoint`` neither loses nor repeats rows.
    """
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("ingestion_date")
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(path)
