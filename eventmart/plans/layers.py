"""Jobs that read and write whole layers: silver rebuilds, incremental loads, gold publishing,
the nightly refresh, the incremental users dimension and the stored report suite.

Layer paths are arguments. Every write replaces either a whole table or exactly the named
``ingestion_date`` partitions, so re-running a job with the same inputs changes nothing. The one
exception is ``refresh_batch``, which appends to bronze: to repeat a batch, land it with
``write_bronze(..., "replace")`` and run the later steps.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventmart.operators import reports, star
from eventmart.operators.clean import clean
from eventmart.schema import GOLD_TABLES
from eventmart.sources.landing import read_bronze, write_bronze
from eventmart.sources.layers import replace_partitions, write_partitions


def _as_date(d):
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def write_tables(tables: dict[str, DataFrame], root: str, tag: str) -> dict[str, int]:
    """Replace ``{root}/{name}`` for every table, as concurrent Spark jobs; rows written per table.

    The tables are independent, so their jobs share the cluster instead of queueing one
    after another. Any failed write raises once all writes have finished.
    """

    def write(item):
        name, df = item
        seen = Observation(f"{tag}_{name}_{uuid.uuid4().hex}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("compression", "zstd").parquet(f"{root}/{name}")
        return name, int(seen.get.get("rows", 0))

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        return dict(pool.map(write, tables.items()))


def _counts_table(spark: SparkSession, name_col: str, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame([(n, int(c)) for n, c in counts], f"{name_col} string, row_count bigint")


def silver_rebuild(spark: SparkSession, bronze_path: str, silver_path: str) -> DataFrame:
    """Clean all bronze history and replace the silver table, partitioned by ingestion_date.

    Each bronze file holds one date, so the rows are written as they are read, without a shuffle or a sort.
    """
    silver = clean(read_bronze(spark, bronze_path))
    write_partitions(silver, silver_path, "ingestion_date", "overwrite")
    return spark.read.parquet(silver_path)


def silver_incremental(spark: SparkSession, bronze_path: str, silver_path: str, dates: list) -> DataFrame:
    """Clean only the named batch dates and replace just those silver partitions.

    Only the named bronze partitions are scanned; a named date with no surviving rows ends
    as an empty partition. The result equals a full rebuild over the same bronze rows.
    """
    dates = [_as_date(d) for d in dates]
    silver = clean(read_bronze(spark, bronze_path, dates))
    replace_partitions(silver, silver_path, "ingestion_date", dates)
    return spark.read.parquet(silver_path)


def gold_publish(spark: SparkSession, silver_path: str, gold_path: str, num_partitions: int | None = None) -> DataFrame:
    """Build the star schema from all silver rows and replace the six gold tables.

    Returns ``(table_name, row_count)`` with the rows each write produced (observed during the
    write, so nothing is recounted). Publishing is table by table, not atomic across tables.
    """
    built = star.build_star(spark.read.parquet(silver_path), num_partitions)
    counts = write_tables(built, gold_path, "gold")
    return _counts_table(spark, "table_name", [(name, counts[name]) for name in GOLD_TABLES])


def read_gold(spark: SparkSession, gold_path: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{gold_path}/{name}") for name in GOLD_TABLES}


def gold_sql_views(spark: SparkSession, gold_path: str, prefix: str = "gold_") -> DataFrame:
    """Register the six gold tables as temporary views ``{prefix}{name}`` for ad-hoc SQL.

    Returns, through SQL over those views, each view's name and row count.
    """
    for name, df in read_gold(spark, gold_path).items():
        df.createOrReplaceTempView(f"{prefix}{name}")
    union = " UNION ALL ".join(
        f"SELECT '{prefix}{name}' AS view_name, '{name}' AS table_name, count(*) AS row_count FROM {prefix}{name}"
        for name in GOLD_TABLES
    )
    return spark.sql(union)


def refresh_batch(
    spark: SparkSession,
    batch_bronze: DataFrame,
    batch_date,
    bronze_path: str,
    silver_path: str,
    gold_path: str,
) -> DataFrame:
    """Nightly refresh: append the batch to bronze, clean that date, republish gold.

    Steps run in order and any failure raises, so later steps never run on partial data.
    Returns the published row count per gold table.
    """
    batch_date = _as_date(batch_date)
    write_bronze(batch_bronze, bronze_path, "append")
    silver_incremental(spark, bronze_path, silver_path, [batch_date])
    return gold_publish(spark, silver_path, gold_path)


def read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None if there is none yet; a given ``schema`` saves reading it from the files."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def users_dim_upsert(spark: SparkSession, silver_path: str, users_path: str, dates: list) -> DataFrame:
    """Merge the named batches' silver rows into the stored users table.

    New users are inserted; known users' first and last times widen and their session-row
    counts grow. Each merge writes the merged table to a new folder below ``users_path``
    and only then records that folder and its batch dates in ``{users_path}_merged_batches``.
    The current table is the newest recorded folder, so a merge that dies half-way leaves
    the previous one current, and a batch recorded before is ignored on replay. Nothing is
    overwritten or deleted.
    """
    log_path = f"{users_path}_merged_batches"
    log = read_or_none(spark, log_path)
    # The log has one row per merged batch date: small and bounded by the calendar.
    entries = [] if log is None else log.select("version", "folder", "ingestion_date").collect()
    done = {r["ingestion_date"] for r in entries}
    latest = max(entries, key=lambda r: r["version"], default=None)
    current = spark.read.parquet(latest["folder"]) if latest is not None else None
    todo = sorted({_as_date(d) for d in dates} - done)
    if not todo:
        return current if current is not None else star.dim_users(spark.read.parquet(silver_path).where(F.lit(False)))
    batch = spark.read.parquet(silver_path).where(F.col("ingestion_date").isin(todo))
    delta = star.dim_users(batch)
    merged = delta if current is None else current.unionByName(delta)
    merged = merged.groupBy("user_id").agg(
        F.min("first_seen_date").alias("first_seen_date"),
        F.max("last_seen_date").alias("last_seen_date"),
        F.sum("total_events").cast("bigint").alias("total_events"),
    )
    version = 1 if latest is None else latest["version"] + 1
    folder = f"{users_path.rstrip('/')}/v{version:06d}-{uuid.uuid4().hex}"
    merged.write.parquet(folder)
    record = [(version, folder, d) for d in todo]
    spark.createDataFrame(record, "version int, folder string, ingestion_date date").write.mode("append").parquet(log_path)
    return spark.read.parquet(folder)


REPORT_NAMES = [
    "top_products",
    "conversion_funnel",
    "daily_active_users",
    "user_segments",
    "purchase_metrics",
    "purchaser_journeys",
    "day_type_behavior",
]


def build_reports(gold: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven business reports over the published gold tables."""
    fact = gold["events"]
    return {
        "top_products": reports.top_products(fact),
        "conversion_funnel": reports.conversion_funnel(fact),
        "daily_active_users": reports.daily_active_users(fact),
        "user_segments": reports.user_segments(reports.user_activity(gold["users"], fact)),
        "purchase_metrics": reports.purchase_metrics(reports.user_purchases(fact)),
        "purchaser_journeys": reports.purchaser_journeys(fact),
        "day_type_behavior": reports.day_type_behavior(fact),
    }


def report_suite(spark: SparkSession, gold_path: str, reports_path: str) -> DataFrame:
    """Compute the seven reports from gold and store each as its own table, replacing it.

    Any failing report raises; the returned ``(report_name, row_count)`` lists all seven.
    """
    counts = write_tables(build_reports(read_gold(spark, gold_path)), reports_path, "report")
    return _counts_table(spark, "report_name", [(name, counts[name]) for name in REPORT_NAMES])


# Reference SQL (DuckDB) for the published row counts -------------------------------------------


def _gold_counts_sql() -> str:
    from eventmart.operators.star import with_star

    return with_star(
        """SELECT 'users' AS table_name, (SELECT count(DISTINCT user_id) FROM silver) AS row_count
UNION ALL SELECT 'sessions', (SELECT count(*) FROM (SELECT DISTINCT session_id, user_id FROM silver))
UNION ALL SELECT 'products', (SELECT count(DISTINCT product_id) FROM silver)
UNION ALL SELECT 'event_types', (SELECT count(DISTINCT event_type) FROM silver)
UNION ALL SELECT 'time', (SELECT count(*) FROM (SELECT DISTINCT timestamp FROM silver))
UNION ALL SELECT 'events', (SELECT count(*) FROM silver)"""
    )


GOLD_PUBLISH_SQL = _gold_counts_sql()


def _report_counts_sql() -> str:
    from eventmart.operators.star import with_star

    return with_star(
        """SELECT 'top_products' AS report_name,
       (SELECT least(count(DISTINCT product_id), 10) FROM fact WHERE event_type = 'product_view') AS row_count
UNION ALL SELECT 'conversion_funnel', 1
UNION ALL SELECT 'daily_active_users',
       (SELECT least(count(DISTINCT CAST(timestamp AS DATE)), 14) FROM fact WHERE timestamp IS NOT NULL)
UNION ALL SELECT 'user_segments', (SELECT count(DISTINCT CASE WHEN n <= 5 THEN 1 WHEN n <= 20 THEN 2 ELSE 3 END)
       FROM (SELECT user_id, count(*) AS n FROM fact GROUP BY 1))
UNION ALL SELECT 'purchase_metrics', 1
UNION ALL SELECT 'purchaser_journeys',
       (SELECT count(*) FROM fact WHERE user_id IN (SELECT user_id FROM fact WHERE event_type = 'purchase'))
UNION ALL SELECT 'day_type_behavior',
       (SELECT count(DISTINCT dayofweek(timestamp) IN (0, 6)) FROM fact WHERE timestamp IS NOT NULL)"""
    )


REPORT_SUITE_SQL = _report_counts_sql()
