"""Landing delivered CSV files as the bronze table.

Layout of the landing zone: ``{root}/{batch date}/delivery={id}/{file_name}``. Each delivery
keeps its own folder, so a file that is delivered twice under the same name lands twice, and
``source_file`` records the name the sender gave it. The batch folder is named by its
ingestion date (``yyyy-MM-dd``).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventmart.schema import BRONZE_SCHEMA, RAW_FIELDS, RAW_SCHEMA
from eventmart.sources.layers import replace_partitions, write_partitions

# Everything after the delivery folder is the file's own name.
_SOURCE_FILE_PATTERN = r"/delivery=[^/]+/(.+)$"
# The batch folder just above the delivery folder is the ingestion date.
_BATCH_DATE_PATTERN = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/delivery=[^/]+/"


def read_landed_csv(spark: SparkSession, batch_dir: str) -> DataFrame:
    """Read every delivered CSV file below ``batch_dir`` with all seven fields as nullable text.

    No type inference: the header is checked against the fixed schema, empty fields read as
    NULL, and nothing is trimmed. Adds ``source_file`` from each file's path.
    """
    raw = csv_reader(spark).csv(batch_dir)
    return raw.select(*RAW_FIELDS, source_file_of(F.col("_metadata.file_path")).alias("source_file"))


def source_file_of(path: Column) -> Column:
    """The sender's file name from a landed file's full path."""
    # Paths are percent-encoded, but a plus sign stands for itself.
    return F.url_decode(F.replace(F.regexp_extract(path, _SOURCE_FILE_PATTERN, 1), F.lit("+"), F.lit("%2B")))


def batch_date_of(path: Column) -> Column:
    """The ingestion date named by a landed file's batch folder."""
    return F.to_date(F.regexp_extract(path, _BATCH_DATE_PATTERN, 1))


def csv_reader(spark: SparkSession, streaming: bool = False):
    """The landing reader: header checked, all seven fields as nullable text, no inference."""
    reader = spark.readStream if streaming else spark.read
    return (
        reader.schema(RAW_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
    )


def with_landing_audit(raw: DataFrame, landed_at: Column | None = None) -> DataFrame:
    """Bronze columns for rows read from the landing zone, batch and file taken from each path."""
    stamp = landed_at if landed_at is not None else F.current_timestamp()
    path = F.col("_metadata.file_path")
    return raw.select(
        *RAW_FIELDS,
        stamp.cast("timestamp").alias("ingestion_timestamp"),
        source_file_of(path).alias("source_file"),
        batch_date_of(path).alias("ingestion_date"),
    )


def land_zone(spark: SparkSession, landing_root: str, bronze_path: str, mode: str = "append") -> DataFrame:
    """Land every batch folder under ``landing_root`` in one job; returns the landed rows per batch.

    The files are read once; finding the batches only lists them. The rows are counted in the
    written partitions by this landing's time stamp, so the cost does not depend on the number of batches.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
    dates = [r[0] for r in files.load(landing_root).select(batch_date_of(F.col("path"))).distinct().collect()]
    landed_at = F.lit(dt.datetime.now(dt.timezone.utc))
    write_bronze(with_landing_audit(csv_reader(spark).csv(landing_root), landed_at), bronze_path, mode, dates)
    written = spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path).where(F.col("ingestion_timestamp") == landed_at)
    counts = dict(written.groupBy("ingestion_date").count().collect())
    return spark.createDataFrame([(d, counts.get(d, 0)) for d in dates], "ingestion_date date, landed_rows bigint")


def add_audit_columns(raw: DataFrame, ingestion_date, landed_at: Column | None = None) -> DataFrame:
    """Add ``ingestion_timestamp`` (landing time) and ``ingestion_date`` (the batch); keeps every row."""
    stamp = landed_at if landed_at is not None else F.current_timestamp()
    return raw.select(
        *RAW_FIELDS,
        stamp.cast("timestamp").alias("ingestion_timestamp"),
        "source_file",
        F.lit(ingestion_date).cast("date").alias("ingestion_date"),
    )


def write_bronze(bronze: DataFrame, bronze_path: str, mode: str = "append", dates: list | None = None) -> None:
    """Write bronze rows partitioned by ``ingestion_date``.

    ``append`` adds the rows (landing a batch twice doubles it); ``replace`` swaps out exactly
    the ingestion dates in ``dates`` (or in the rows) and leaves every other partition alone,
    so repeating it changes nothing. Rows are written where they are read: a task adds one file
    to each date it meets, and no line is shuffled.
    """
    if mode == "append":
        write_partitions(bronze, bronze_path, "ingestion_date", "append")
    elif mode == "replace":
        replace_partitions(bronze, bronze_path, "ingestion_date", dates)
    else:
        raise ValueError(f"unknown bronze write mode: {mode!r}")


def land_batch(
    spark: SparkSession,
    batch_dir: str,
    bronze_path: str,
    ingestion_date,
    mode: str = "append",
    landed_at: Column | None = None,
) -> DataFrame:
    """Land one batch's delivered files into bronze; returns the landed row count per batch.

    The count comes from the write itself (an observed metric), so the files are read once.
    """
    if isinstance(ingestion_date, str):
        ingestion_date = dt.date.fromisoformat(ingestion_date)
    bronze = add_audit_columns(read_landed_csv(spark, batch_dir), ingestion_date, landed_at)
    landed = Observation(f"landed_rows_{uuid.uuid4().hex}")
    observed = bronze.observe(landed, F.count(F.lit(1)).alias("rows"))
    write_bronze(observed, bronze_path, mode, [ingestion_date])
    rows = landed.get.get("rows", 0)
    return spark.createDataFrame([(ingestion_date, int(rows))], "ingestion_date date, landed_rows bigint")


def read_bronze(spark: SparkSession, bronze_path: str, dates: list | None = None) -> DataFrame:
    """Read all bronze batches as one table; with ``dates``, only those partitions are scanned."""
    df = spark.read.parquet(bronze_path)
    if dates is not None:
        df = df.where(F.col("ingestion_date").isin([_as_date(d) for d in dates]))
    return df


def _as_date(d):
    return dt.date.fromisoformat(d) if isinstance(d, str) else d
