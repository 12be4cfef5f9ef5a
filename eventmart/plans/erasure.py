"""Erasing customers who have been inactive for long from every stored layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators.components import staged
from eventmart.operators.star import with_star
from eventmart.plans.layers import gold_publish, read_gold
from eventmart.sources.layers import replace_partitions


def person(user_id: str) -> Column:
    """The person behind a user id: outer blanks and a trailing ``.0`` are ways of writing the same number."""
    return F.regexp_replace(F.trim(user_id), r"\.0$", "")


def inactive_people(silver: DataFrame, cutoff: str) -> DataFrame:
    """(person) whose latest known event is before ``cutoff``; people without any known time are not among them."""
    latest = silver.groupBy(person("user_id").alias("person")).agg(F.max("timestamp").alias("latest"))
    return latest.where(F.col("latest") < F.lit(cutoff).cast("timestamp_ntz")).select("person")


def _remove_people(spark: SparkSession, path: str, user_id: str, people: DataFrame) -> None:
    """Rewrite the partitions of a layer that hold rows of ``people`` without them; others are not touched.

    The rows to keep are written aside first, so a rewrite that fails half-way can be run again.
    """
    rows = spark.read.parquet(path)
    theirs = rows.join(people, person(user_id) == F.col("person"), "left_semi")
    dates = [r[0] for r in theirs.select("ingestion_date").distinct().collect()]  # bounded by the calendar
    if dates:
        kept = rows.where(F.col("ingestion_date").isin(dates)).join(people, person(user_id) == F.col("person"), "left_anti")
        replace_partitions(staged(kept, "rows-to-keep"), path, "ingestion_date", dates)


def _row_counts(spark: SparkSession, bronze_path: str, silver_path: str, gold_path: str, name: str) -> DataFrame:
    tables = {"bronze": spark.read.parquet(bronze_path), "silver": spark.read.parquet(silver_path)} | read_gold(spark, gold_path)
    counts = [t.agg(F.count(F.lit(1)).alias(name)).select(F.lit(table).alias("table_name"), name) for table, t in tables.items()]
    return staged(reduce(DataFrame.union, counts), "row-counts")


def erase_inactive(spark: SparkSession, bronze_path: str, silver_path: str, gold_path: str, cutoff: str) -> DataFrame:
    """Remove every row of people inactive since ``cutoff`` from bronze, silver and gold: rows before and after per table.

    Who is inactive is decided once, from silver, and holds for rejected bronze rows too. Rows
    without a user stay. Gold is published again from what is left. A second run removes nothing.
    """
    before = _row_counts(spark, bronze_path, silver_path, gold_path, "rows_before")
    people = staged(inactive_people(spark.read.parquet(silver_path), cutoff), "inactive-people")
    _remove_people(spark, bronze_path, "UserID", people)
    _remove_people(spark, silver_path, "user_id", people)
    gold_publish(spark, silver_path, gold_path)
    return before.join(_row_counts(spark, bronze_path, silver_path, gold_path, "rows_after"), "table_name")


# Reference SQL (DuckDB) over the delivery-log tables, with the cutoff 2026-03-15.
_COUNTS = """SELECT unnest(['silver', 'users', 'sessions', 'products', 'event_types', 'time', 'events']) AS table_name,
       unnest([count(*), count(DISTINCT user_id), count(DISTINCT (session_id, user_id)), count(DISTINCT product_id),
               count(DISTINCT event_type), count(DISTINCT timestamp) + coalesce(max((timestamp IS NULL)::INT), 0), count(*)]) AS n FROM """
_PERSON = r"regexp_replace(trim({}, ' '), '\.0$', '')"
ERASE_INACTIVE_SQL = with_star(
    f""", gone AS (SELECT {_PERSON.format("user_id")} AS person FROM silver GROUP BY 1 HAVING max(timestamp) < TIMESTAMP '2026-03-15 00:00:00'),
kept AS (SELECT * FROM silver WHERE {_PERSON.format("user_id")} NOT IN (SELECT person FROM gone)),
b AS ({_COUNTS} silver UNION ALL SELECT 'bronze', count(*) FROM bronze),
a AS ({_COUNTS} kept UNION ALL SELECT 'bronze', count(*) FROM bronze
      WHERE UserID IS NULL OR {_PERSON.format("UserID")} NOT IN (SELECT person FROM gone))
SELECT table_name, b.n AS rows_before, a.n AS rows_after FROM b JOIN a USING (table_name)"""
)
