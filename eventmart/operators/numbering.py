"""Gap-free, ordered row numbers without a single-partition window.

A global ``row_number()`` sorts everything in one task. Instead the rows are
range-partitioned on the full sort key (Spark samples the key to balance the ranges, so a
hot leading value is spread over partitions), sorted within each range, and given their
position inside the range. That sorted, positioned data is written once as Parquet below
the shared checkpoint folder, so the per-range row counts and the final numbers are
computed from the same materialized ranges: nothing is re-sampled or re-shuffled, and a
lost executor re-reads the files instead of recomputing the sort. Each row's number is its
position plus the rows in all earlier ranges; the per-range counts are one row per
partition, so broadcasting them is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PART = "__range_part"
_POS = "__range_pos"


def _materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back."""
    from eventmart.plans.storage import new_run_dir

    path = new_run_dir(df.sparkSession, "numbering")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _sort_keys(order_cols):
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_cols]


def number_rows(
    df: DataFrame,
    order_cols: list,
    index_col: str = "row_index",
    start: int = 1,
    num_partitions: int | None = None,
    keep_ranges: bool = False,
) -> DataFrame:
    """Add ``index_col`` numbering all rows ``start, start+1, ...`` in ``order_cols`` order.

    Ascending with NULLs first for plain column names; pass Column sort orders for anything
    else. Rows equal in every order column get consecutive numbers in an unspecified order.
    Runs one job to materialize the sorted ranges in the shared folder; the result reads
    those files. With ``keep_ranges`` the range id and position columns stay, for
    ``running_max``.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _sort_keys(order_cols)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    part = F.spark_partition_id()
    positioned = ranged.withColumns(
        # The id's low 33 bits count rows within the partition, in sorted order.
        {_PART: part, _POS: F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)}
    )
    positioned = _materialize(positioned)
    counts = positioned.groupBy(_PART).agg(F.count(F.lit(1)).alias("__range_rows"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("__range_rows").over(before), F.lit(0)).alias("__range_offset"))
    numbered = positioned.join(F.broadcast(offsets), _PART)
    numbered = numbered.withColumn(index_col, F.col("__range_offset") + F.col(_POS) + F.lit(start)).drop(
        "__range_offset"
    )
    return numbered if keep_ranges else numbered.drop(_PART, _POS)


def _running(numbered: DataFrame, value, out: str, fold, merge) -> DataFrame:
    """Fold ``value`` over all rows up to each one; earlier ranges come in as one row each."""
    value = F.col(value) if isinstance(value, str) else value
    tagged = numbered.withColumn("__value", value)
    upto = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumn("__local", fold("__value").over(upto))
    per_range = tagged.groupBy(_PART).agg(fold("__value").alias("__range_value"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select(_PART, fold("__range_value").over(earlier).alias("__carry"))
    return (
        local.join(F.broadcast(carry), _PART)
        .withColumn(out, merge(F.col("__local"), F.col("__carry")))
        .drop("__value", "__local", "__carry")
    )


def running_max(numbered: DataFrame, value, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` over all rows up to this one in numbering order.

    ``numbered`` must come from ``number_rows(..., keep_ranges=True)``. Each balanced range
    is scanned by one window task; the maxima of all earlier ranges (one row per range)
    are carried in with a broadcast join, so no key or group decides a task's size.
    """
    return _running(numbered, value, out, F.max, F.greatest)


def running_total(numbered: DataFrame, value, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` up to and including this row; works like ``running_max``."""
    zero = F.lit(0)
    return _running(numbered, value, out, F.sum, lambda a, b: F.coalesce(a, zero) + F.coalesce(b, zero))


def previous_row(numbered: DataFrame, columns: list[str], out: str) -> DataFrame:
    """Add ``out``: a struct of ``columns`` of the row numbered just before this one, NULL for the first; works like ``running_max``."""
    row = F.struct(*columns)
    before = F.lag(row).over(Window.partitionBy(_PART).orderBy(_POS))
    last = numbered.groupBy(_PART).agg(F.max_by(row, F.col(_POS)).alias("__last"))
    carry = last.select(_PART, F.lag("__last").over(Window.orderBy(_PART)).alias("__carry"))
    return numbered.withColumn("__before", before).join(F.broadcast(carry), _PART).withColumn(
        out, F.coalesce("__before", "__carry")
    ).drop("__before", "__carry")
