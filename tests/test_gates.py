"""Merged events, gated batches and open carts: whole logs against reference SQL, and made-up rows with known answers."""

import datetime as dt

import pytest

from eventmart.operators import batch_gate, events_once
from eventmart.plans import jobs
from eventmart.schema import RAW_FIELDS
from eventmart.sources import feed
from eventmart.streaming import aggregates, carts
from tests.compare import assert_same_rows, duck

LINES = "file_id long, line_no long, " + ", ".join(f"{c} string" for c in RAW_FIELDS)
FILES = "file_id long, file_name string, source_system string, batch_date date, received_at timestamp_ntz, declared_rows long"


def _bronze(spark, batches):
    """Bronze rows of one made-up file per batch."""
    lines = [(i, n, *row) for i, rows in enumerate(batches) for n, row in enumerate(rows)]
    files = [(i, f"web/{i}.csv", "web", dt.date(2026, 4, 1 + i), dt.datetime(2026, 4, 1 + i), None) for i in range(len(batches))]
    return feed.bronze_from_feed(spark.createDataFrame(lines, LINES), spark.createDataFrame(files, FILES))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.deduplicated_events_job, events_once.EVENTS_ONCE_SQL),
        (jobs.gated_batch_publish_job, batch_gate.BATCH_GATE_SQL),
    ],
    ids=["events once", "gated batches"],
)
def test_job_matches_reference(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duck(tables), sql)


def test_spellings_of_one_event_are_merged(spark):
    # Made-up purchase, spelled in four ways; the last line lacks a usable amount.
    event = ("12", "s", "2026-03-04 05:06:00", "purchase", "SKU-1", "1012.50", "success")
    spelled = [
        event,
        (" 12.0 ", "s ", "04/03/2026 05:06", "Purchase", "sku-1?ref=é", "1,012.50", "SUCCESS"),
        ("12", "s", "2026-03-04T05:06:00.000", "PURCHASE ", " SKU-1 ", " 1012.5", "success"),
    ]
    broken = ("12", "NULL", "", "purchase", "SKU-1", "10,12.50", "")
    unified = events_once.unify(_bronze(spark, [[broken], spelled, [event]]))
    [row] = events_once.merge_copies(unified).collect()
    assert (row["user_id"], row["product_id"], str(row["amount"]), row["copies"]) == ("12", "SKU-1", "1012.50", 4)
    assert row["first_ingestion_date"] == dt.date(2026, 4, 2)
    [left] = events_once.rejected_as_landed(unified).collect()
    assert (left["rule"], left["Amount"], left["SessionID"]) == ("missing_amount", "10,12.50", "NULL")


def test_only_failing_limits_hold_a_batch(spark):
    good = ("1", "s", "2026-04-01 00:00:00", "login", None, None, None)
    bronze = _bronze(spark, [[good], [good, good, (None, *good[1:])], [(*good[:1], None, *good[2:])]])
    dates = [dt.date(2026, 4, d) for d in (1, 2, 3, 9)]
    files = spark.createDataFrame([(d,) for d in dates], "batch_date date")
    metrics = batch_gate.batch_metrics(bronze, files, files.where("batch_date = '2026-04-09'"))
    limits = [
        ("reject_rate", 0.1, "fail"),
        ("duplicate_line_rate", 0.1, "warn"),
        ("null_session_rate", None, "fail"),
        ("short_file_count", 0.0, "warn"),
        ("late_event_rate", 0.0, "fail"),
    ]
    alerts = batch_gate.breaches(metrics, spark.createDataFrame(limits, "metric string, limit_value double, severity string"))
    got = {r["batch_date"].day: (r["landed_rows"], r["status"], r["breached"]) for r in batch_gate.verdicts(metrics, alerts).collect()}
    assert got == {
        1: (1, "published", ""),
        2: (3, "held", "duplicate_line_rate,reject_rate"),
        3: (1, "published", ""),
        9: (0, "published", "short_file_count"),
    }


def test_a_cart_leaves_the_list_when_it_is_closed(spark, scratch):
    schema = "user_id string, session_id string, timestamp timestamp_ntz, event_type string, product_id string"
    at = lambda minute: dt.datetime(2026, 4, 1, 10, minute)
    # Made-up sessions; each wave is delivered after the one before has been counted.
    waves = [
        [("u", "a", at(1), "add_to_cart", "p"), ("u", "a", at(2), "add_to_cart", "q"), ("v", "a", at(3), "add_to_cart", "p")],
        [("u", "a", at(2), "remove_from_cart", "q"), ("u", None, at(9), "add_to_cart", "q"), ("v", "a", at(3), "add_to_cart", "p")],
        [("u", "a", at(5), "purchase", "other"), ("u", "a", at(4), "add_to_cart", "q"), ("v", "a", at(2), "purchase", "p")],
        [("u", "a", at(6), "add_to_cart", "q")],
    ]
    listed = []
    for wave in waves:
        spark.createDataFrame(wave, schema).write.mode("append").parquet(f"{scratch}/silver")
        silver = spark.readStream.schema(schema).parquet(f"{scratch}/silver")
        aggregates.finish(aggregates.start_change_log(carts.cart_times(silver), f"{scratch}/log", f"{scratch}/progress"))
        rows = carts.open_carts_table(spark, f"{scratch}/log").collect()
        listed.append({(r["user_id"], r["product_id"], r["added_at"].minute) for r in rows})
    v = ("v", "p", 3)
    assert listed == [{("u", "p", 1), ("u", "q", 2), v}, {("u", "p", 1), v}, {v}, {("u", "q", 6), v}]


def test_rows_beyond_the_allowed_lateness_raise(spark, scratch):
    schema = "user_id string, session_id string, timestamp timestamp_ntz, event_type string, product_id string"
    for day, fails in ((dt.datetime(2026, 4, 30), False), (dt.datetime(2026, 4, 29), False), (dt.datetime(2026, 3, 2), True)):
        spark.createDataFrame([("u", "a", day, "add_to_cart", "p")], schema).write.mode("append").parquet(f"{scratch}/silver")
        silver = spark.readStream.schema(schema).parquet(f"{scratch}/silver")
        query = aggregates.start_change_log(carts.cart_times(silver), f"{scratch}/log", f"{scratch}/progress")
        if fails:
            with pytest.raises(RuntimeError, match="later than the allowed lateness"):
                aggregates.finish(query)
        else:
            aggregates.finish(query)


def test_layers_are_stored_with_strong_compression(spark, tiny_dir):
    files = jobs.silver_rebuild_job(spark, tiny_dir).inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)
