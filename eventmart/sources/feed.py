"""The landing zone as tables: one row per delivered file and one row per data line.

Collectors' deliveries are also logged as two tables: ``feed_files`` (one row per delivered
CSV file, with its batch and arrival time) and ``feed_lines`` (one row per data line, the
seven fields as sent). ``bronze_from_feed`` turns them into exactly the rows that landing
the CSV files would produce, so every later layer can be rebuilt straight from the log.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.parsing import blank_to_null
from eventmart.schema import RAW_FIELDS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def read_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_files")


def bronze_from_feed(
    feed_lines: DataFrame, feed_files: DataFrame, landed_at: Column | None = None
) -> DataFrame:
    """Bronze rows for every logged line: raw fields as sent (empty -> NULL) plus audit columns.

    ``source_file`` is the delivered file's name and ``ingestion_date`` its batch date. A file
    delivered twice appears twice, as it was landed twice. The join to ``feed_files`` is a
    plain equi-join: Spark broadcasts the file log only when its measured size allows.
    """
    files = feed_files.select("file_id", F.col("file_name").alias("source_file"), F.col("batch_date").alias("ingestion_date"))
    stamp = landed_at if landed_at is not None else F.current_timestamp()
    return feed_lines.join(files, "file_id").select(
        *[blank_to_null(name).alias(name) for name in RAW_FIELDS],
        stamp.cast("timestamp").alias("ingestion_timestamp"),
        "source_file",
        "ingestion_date",
    )
