"""Steps that must not shuffle whole lines, or read the feed again, however large the tables are."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from eventmart.operators import customers, events_once, feed_audit, quality, recommendations, reports, star
from eventmart.plans import layers
from eventmart.plans.jobs import bronze_of, fact_rows_of, silver_of
from eventmart.schema import RAW_FIELDS
from eventmart.sources import landing
from eventmart.sources.feed import read_feed_lines


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_candidates_are_ranked_where_the_customers_views_are(spark):
    seen = spark.createDataFrame([("u", "a"), ("u", "b"), ("v", "a")], "user_id string, product_id string")
    partners = spark.createDataFrame([("a", "b", 1.0), ("a", "c", 2.0), ("b", "c", 1.0)], "product_id string, partner string, lift double")
    popular = spark.createDataFrame([("a", 10, 1), ("b", 10, 2), ("c", 1, 3)], "product_id string, viewers long, place long")
    found = recommendations._joint_candidates(seen, partners, popular, 2)
    assert plan(found).count("Exchange hashpartitioning") == 1
    assert {(r.user_id, r.product_id, round(r.score, 6)) for r in found.collect()} == {("u", "c", 1.5), ("v", "b", 3.302585), ("v", "c", 2.0)}


def test_distinct_lines_are_counted_without_shuffling_their_text(spark):
    rows = [("1", None, "t"), (None, "1", "t"), ("1", None, "t")]
    lines = spark.createDataFrame(rows, "UserID string, SessionID string, Timestamp string")
    lines = lines.withColumns({c: F.lit(None).cast("string") for c in RAW_FIELDS[3:]})
    counted = lines.select(F.count_distinct(*quality._line_digest()).alias("n"))
    assert counted.first().n == 2


def test_clusters_read_their_features_from_a_stored_table(spark, tiny_dir):
    fact = fact_rows_of(spark, tiny_dir)
    activity = reports.user_activity(star.dim_users(silver_of(spark, tiny_dir)), fact)
    assert all("cluster-features" in f for f in customers.cluster_features(activity, fact).inputFiles())


def test_the_churn_model_reads_its_features_from_a_stored_table(spark, tiny_dir):
    assert all("churn-features" in f for f in customers.churn_model(fact_rows_of(spark, tiny_dir)).inputFiles())


def test_a_landing_counts_only_its_own_rows(spark, scratch, monkeypatch):
    folder = Path(scratch, "landing", "2026-03-01", "delivery=1")
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text(",".join(RAW_FIELDS) + "\n1,,,x,,,\n2,,,x,,,\n")
    monkeypatch.setattr(landing, "Observation", None)  # counting every batch while the rows are written is slow with many batches
    for _ in range(2):
        landed = landing.land_zone(spark, f"{scratch}/landing", f"{scratch}/bronze")
        assert [tuple(r) for r in landed.collect()] == [(dt.date(2026, 3, 1), 2)]
    assert spark.read.parquet(f"{scratch}/bronze").count() == 4


def test_layers_are_written_where_their_rows_are_read(spark, scratch):
    setting = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    rows = spark.range(0, 40, 1, 2).select(
        *[F.col("id").cast("string").alias(c) for c in RAW_FIELDS],
        F.current_timestamp().alias("ingestion_timestamp"),
        F.lit("a.csv").alias("source_file"),
        F.expr("date_add(date'2026-03-01', cast(id % 2 as int))").alias("ingestion_date"),
    )
    landing.write_bronze(rows, f"{scratch}/bronze")
    bronze = spark.read.parquet(f"{scratch}/bronze")
    assert len(bronze.inputFiles()) == 4  # two tasks, each with rows of two dates: a shuffle would have put each date in one task
    assert bronze.groupBy("ingestion_date").count().count() == 2 and bronze.distinct().count() == 40
    layers.silver_rebuild(spark, f"{scratch}/bronze", f"{scratch}/silver")
    assert spark.read.parquet(f"{scratch}/silver").count() == 40
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == setting


def test_repeated_lines_are_shuffled_once(spark, tiny_dir):
    steps = plan(feed_audit.duplicate_event_report(read_feed_lines(spark, tiny_dir)))
    assert steps.count("Exchange hashpartitioning") == 1
    assert steps.rindex("HashAggregate") < steps.index("Exchange")  # plans list the last step first


def test_events_are_dealt_out_before_their_copies_are_counted(spark, tiny_dir):
    steps = plan(events_once.merge_copies(events_once.unify(bronze_of(spark, tiny_dir))))
    assert steps.rindex("HashAggregate") < steps.index("Exchange hashpartitioning")
