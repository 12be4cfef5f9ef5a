"""The second event source: its silver rows against reference SQL, and the shop feed's own rows unchanged."""

import pytest

from eventmart.plans import jobs
from eventmart.sources.app_events import APP_EVENTS_SILVER_SQL
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_new_source_flows_into_all_layers(spark, request, monkeypatch, scratch, folder):
    tables = request.getfixturevalue(folder)
    monkeypatch.setattr(jobs.storage, "new_run_dir", lambda spark, name: f"{scratch}/{name}")
    added = jobs.new_source_onboarding_job(spark, tables)
    assert_same_rows(added, duck(tables, ["events"]), APP_EVENTS_SILVER_SQL)

    run = f"{scratch}/new-source"
    silver = spark.read.parquet(f"{run}/silver").drop("ingestion_timestamp")
    feed = jobs.silver_of(spark, tables).drop("ingestion_timestamp").select(silver.columns)
    kept = silver.where("source_file <> 'app-events'")
    assert kept.exceptAll(feed).count() == 0 and feed.exceptAll(kept).count() == 0
    assert spark.read.parquet(f"{run}/gold/events").count() == silver.count()
