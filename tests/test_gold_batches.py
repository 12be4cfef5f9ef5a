"""Gold tables merged batch by batch, against tables built from all history at once."""

import datetime as dt

import duckdb
import pytest

from eventmart.operators import star
from eventmart.plans import gold_batches, jobs
from eventmart.schema import SILVER_SCHEMA
from tests.compare import assert_same_rows

FIRST, SECOND, THIRD = (dt.date(2026, 4, day) for day in (1, 2, 3))


def _event(day, user, session, hour, kind, product=None):
    time = None if hour is None else dt.datetime(2026, 4, 1, hour)
    return (user, session, time, kind, product, None, None, None, "made-up.csv", day)


def _merged(spark, silver, path, *days):
    for day in days:
        gold_batches.merge_batch(spark, silver, path, day)
    return gold_batches.read_merged_gold(spark, path)


def _sorted(df):
    return sorted(map(str, df.collect()))


@pytest.fixture()
def silver(spark, scratch):
    """Made-up batches: the second brings back a customer with an earlier event, repeats a row and has no time for another."""
    rows = [
        _event(FIRST, "1", "a", 9, "product_view", "P1"),
        _event(FIRST, "2", None, 8, "login"),
        _event(SECOND, "1", "a", 7, "product_view", "P1"),
        _event(SECOND, "1", "a", 7, "product_view", "P1"),
        _event(SECOND, "3", "b", None, "product_view", "P2"),
        _event(THIRD, "2", None, None, "logout"),
    ]
    path = f"{scratch}/silver"
    spark.createDataFrame(rows, SILVER_SCHEMA).write.partitionBy("ingestion_date").parquet(path)
    return path


def test_merged_tables_equal_a_full_build(spark, silver, scratch):
    gold = _merged(spark, silver, f"{scratch}/gold", FIRST, SECOND, THIRD)
    for name, want in star.dimensions(spark.read.parquet(silver)).items():
        assert gold[name].columns == want.columns
        assert _sorted(gold[name]) == _sorted(want), name
    ids = [(r["event_id"], r["ingestion_date"].day, r["user_id"]) for r in gold["events"].orderBy("event_id").collect()]
    assert ids == [(1, 1, "2"), (2, 1, "1"), (3, 2, "3"), (4, 2, "1"), (5, 2, "1"), (6, 3, "2")]


def test_known_customers_are_not_rewritten_with_every_batch(spark, scratch):
    days = [dt.date(2026, 4, day) for day in range(1, 6)]
    path, gold_path = f"{scratch}/silver", f"{scratch}/gold"
    rows = [_event(day, str(day.day), "a", day.day, "login") for day in days]  # made up: one new customer a day
    spark.createDataFrame(rows, SILVER_SCHEMA).write.partitionBy("ingestion_date").parquet(path)
    gold = _merged(spark, path, gold_path, *days)
    for name, want in star.dimensions(spark.read.parquet(path)).items():
        assert _sorted(gold[name]) == _sorted(want), name
    for name in ("users", "sessions", "time"):
        assert spark.read.parquet(f"{gold_path}/v*/{name}").count() == 1 + 2 + 1 + 4 + 1


def test_repeated_and_unrecorded_merges_change_nothing(spark, silver, scratch):
    path = f"{scratch}/gold"
    before = _sorted(_merged(spark, silver, path, FIRST, SECOND)["events"])
    spark.range(5).write.parquet(f"{path}/v000003-died/events")  # what a merge leaves that failed before it was recorded
    assert not gold_batches.merge_batch(spark, silver, path, FIRST)
    assert _sorted(gold_batches.read_merged_gold(spark, path)["events"]) == before
    assert _sorted(_merged(spark, silver, path, dt.date(2026, 4, 9))["events"]) == before  # a batch without rows
    with pytest.raises(ValueError, match="later"):
        gold_batches.merge_batch(spark, silver, path, THIRD)


def test_job_matches_reference(spark, small_dir, scratch):
    files = spark.read.parquet(f"{small_dir}/feed_files.parquet").where("batch_date BETWEEN '2026-03-31' AND '2026-04-03'")
    files.write.parquet(f"{scratch}/feed_files.parquet")
    lines = spark.read.parquet(f"{small_dir}/feed_lines.parquet").join(files, "file_id", "left_semi")
    lines.write.parquet(f"{scratch}/feed_lines.parquet")
    con = duckdb.connect()
    for table in ("feed_files", "feed_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{scratch}/{table}.parquet/*.parquet')")
    assert_same_rows(jobs.gold_incremental_job(spark, scratch), con, gold_batches.MERGED_EVENTS_SQL)
