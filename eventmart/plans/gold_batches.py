"""Gold tables that grow batch by batch instead of being rebuilt from all history.

Each merge writes one new folder below the gold path and then records it in ``merged_batches``; only
recorded folders are read. A merge that dies half-way therefore changes nothing, a repeated one
is ignored, and readers never see a half-updated star.

* ``events`` only ever gains rows: a folder holds those of its batch, and the table is all folders together.
* The dimensions are merged in steps. Every second merge takes in the folder before its own, every
  fourth the last four batches, every eighth the last eight, and so on. A table is then made of a
  few folders (seven at most for 127 batches), and a row is rewritten as few times, not with every batch.

The merged batch is the only part of silver that is read. Batches merged in ascending order get
event ids in that order, and an id never changes once given.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators import star
from eventmart.operators.numbering import number_rows
from eventmart.plans.layers import read_or_none, write_tables
from eventmart.schema import FACT_COLUMNS, FACT_ORDER, GOLD_TABLES, SILVER_SCHEMA

MERGES = "version int, folder string, ingestion_date date, events long"
#: Events that one task sorts and numbers.
EVENTS_PER_TASK = 1_000_000


def _merges(spark: SparkSession, gold_path: str) -> list:
    """The recorded merges, oldest first: one small row per batch."""
    log = read_or_none(spark, f"{gold_path}/merged_batches", MERGES)
    return [] if log is None else sorted(log.collect(), key=lambda m: m["version"])


def _newest_first(version: int, after: int = 0) -> list[int]:
    """The merges whose dimension folders together cover all batches from ``after + 1`` to ``version``."""
    found = []
    while version > after:
        found.append(version)
        version -= _batches_in(version)
    return found


def _batches_in(version: int) -> int:
    """How many batches the dimension folders of a merge cover: the largest power of two that divides its number."""
    return version & -version


def _read(spark: SparkSession, folders: list[str], name: str) -> DataFrame:
    """One table of several folders. All have the same columns, so one is asked for them."""
    return spark.read.schema(spark.read.parquet(f"{folders[0]}/{name}").schema).parquet(*[f"{f}/{name}" for f in folders])


def read_merged_gold(spark: SparkSession, gold_path: str) -> dict[str, DataFrame]:
    """The six gold tables as of the last recorded merge, by name; fails if nothing was merged yet."""
    merges = _merges(spark, gold_path)
    if not merges:
        raise ValueError(f"no batch has been merged into {gold_path}")
    parts = [merges[v - 1]["folder"] for v in _newest_first(len(merges))]
    dimensions = {name: merge(_read(spark, parts, name)) for name, merge in MERGED_BY.items()}
    tables = dimensions | {"events": _read(spark, [m["folder"] for m in merges], "events")}
    return {name: tables[name] for name in GOLD_TABLES}


def _widened(users: DataFrame) -> DataFrame:
    return users.groupBy("user_id").agg(
        F.min("first_seen_date").alias("first_seen_date"),
        F.max("last_seen_date").alias("last_seen_date"),
        F.sum("total_events").alias("total_events"),
    )


def _extended(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("session_id", "user_id").agg(
        F.min("session_start_time").alias("session_start_time"),
        F.max("session_end_time").alias("session_end_time"),
        F.sum("session_event_count").alias("session_event_count"),
    )


#: How rows of several batches become one table, by dimension.
MERGED_BY = {
    "users": _widened,
    "sessions": _extended,
    "products": DataFrame.distinct,
    "event_types": DataFrame.distinct,
    "time": DataFrame.distinct,
}


def merge_batch(spark: SparkSession, silver_path: str, gold_path: str, ingestion_date: dt.date) -> bool:
    """Bring the gold tables up to date with the silver rows of one batch; false if it was merged before.

    ``events`` also has each row's ``ingestion_date``. New rows get the ids after the largest one
    so far, in the order of the events fact. A batch that was merged before changes nothing. One
    older than the newest merged batch is refused, as its ids would be out of order.
    """
    merges = _merges(spark, gold_path)
    if any(m["ingestion_date"] == ingestion_date for m in merges):
        return False
    if any(m["ingestion_date"] > ingestion_date for m in merges):
        raise ValueError(f"a batch later than {ingestion_date} has been merged already")

    partition = read_or_none(spark, f"{silver_path}/ingestion_date={ingestion_date}")
    batch = spark.createDataFrame([], SILVER_SCHEMA) if partition is None else partition
    numbered = sum(m["events"] for m in merges)
    tasks = -(-batch.count() // EVENTS_PER_TASK) or 1
    events = number_rows(star.fact_rows(batch), FACT_ORDER, "event_id", numbered + 1, tasks)
    tables = star.dimensions(batch) | {"events": events.select(*FACT_COLUMNS, F.lit(ingestion_date).alias("ingestion_date"))}
    version = len(merges) + 1
    recent = [merges[v - 1]["folder"] for v in _newest_first(version - 1, after=version - _batches_in(version))]
    if recent:
        tables |= {name: merge(_read(spark, recent, name).unionByName(tables[name])) for name, merge in MERGED_BY.items()}

    folder = f"{gold_path}/v{version:06d}-{uuid.uuid4().hex}"
    rows = write_tables(tables, folder, "merge")
    merge = (version, folder, ingestion_date, rows["events"])
    spark.createDataFrame([merge], MERGES).coalesce(1).write.mode("append").parquet(f"{gold_path}/merged_batches")
    return True


# Reference SQL (DuckDB) for the events table once all batches are merged.
MERGED_EVENTS_SQL = star.with_star(
    """SELECT row_number() OVER (ORDER BY ingestion_date, timestamp ASC NULLS FIRST, user_id ASC NULLS FIRST,
         session_id ASC NULLS FIRST, event_type ASC NULLS FIRST, product_id ASC NULLS FIRST,
         amount ASC NULLS FIRST, outcome ASC NULLS FIRST) AS event_id,
       user_id, session_id, product_id, event_type, amount, outcome, timestamp, ingestion_date
FROM silver"""
)
