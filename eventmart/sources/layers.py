"""Writing partitioned Parquet layers with replace semantics per partition."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


#: So many partitions a task may write side by side; it sorts only the rows of any further ones.
OPEN_PARTITIONS = 128


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[None]:
    """Let tasks keep a file open for each partition they meet, instead of sorting their rows by partition first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_partitions(df: DataFrame, path: str, column: str, mode: str) -> None:
    """Write ``df`` to the Parquet table at ``path``, partitioned by ``column``, without a shuffle or a sort."""
    with side_by_side(df.sparkSession):
        df.write.mode(mode).option("compression", "zstd").partitionBy(column).parquet(path)


def _partition_path(path: str, column: str, value) -> str:
    return f"{path.rstrip('/')}/{column}={value}"


def replace_partitions(df: DataFrame, path: str, column: str, values: list | None = None) -> list:
    """Replace the ``column`` partitions of the Parquet table at ``path`` that ``df`` holds.

    Other partitions stay untouched (dynamic partition overwrite). Each value in ``values``
    that ``df`` has no rows for is replaced by an empty partition, so a batch whose rows all
    disappeared does not keep its old contents. Returns the values that received rows.
    """
    seen = Observation(f"partitions_written_{uuid.uuid4().hex}")
    observed = df.observe(seen, F.collect_set(F.col(column)).alias("values"))
    with side_by_side(df.sparkSession):
        (
            observed.write.mode("overwrite")
            .option("compression", "zstd")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(path)
        )
    written = list(seen.get.get("values") or [])
    if values:
        empty = df.where(F.lit(False)).drop(column)
        for value in values:
            if value not in written:
                empty.write.mode("overwrite").parquet(_partition_path(path, column, _text(value)))
    return written


def _text(value) -> str:
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return str(value)
