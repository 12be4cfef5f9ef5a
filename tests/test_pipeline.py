"""Hand-built feeds with known answers, layer round trips and exact helpers."""

import datetime as dt
import os
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventmart.functions.ratios import half_up_pct, mean_half_up
from eventmart.operators import clean, numbering, reports, star
from eventmart.plans import layers
from eventmart.schema import FACT_ORDER, RAW_FIELDS
from eventmart.sources import feed, landing

# A small feed made up for the tests: 17 lines covering a time tie, a session id shared by
# two users, a missing session, an unknown type, a failed purchase under 1.00, a negative
# amount across midnight, unparseable time and amount, and one violation of each rule.
HAND_LINES = [
    ("1", "s1", "2024-01-05 10:00:00", "page_view", "", "", ""),
    ("1", "s1", "2024-01-05 10:01:00", "product_view", "p1", "", ""),
    ("1", "s1", "2024-01-05 10:02:00", "add_to_cart", "p1", "", ""),
    ("1", "s1", "2024-01-05 10:03:00", "purchase", "p1", "10.00", "success"),
    ("1", "s2", "2024-01-06 09:00:00", "product_view", "p2", "", ""),
    ("1", "s2", "2024-01-06 09:05:00", "purchase", "p2", "30.00", "success"),
    ("2", "s1", "2024-01-06 09:00:00", "product_view", "p1", "", ""),
    ("2", "s1", "2024-01-06 09:10:00", "add_to_cart", "p1", "", ""),
    ("2", "", "2024-01-07 12:00:00", "login", "", "", ""),
    ("10", "s3", "2024-01-07 23:59:59", "purchase", "p3", "0.50", "failure"),
    ("10", "s3", "2024-01-08 00:00:00", "purchase", "p3", "-5.00", "success"),
    ("3", "s4", "not-a-time", "product_view", "p1", "", ""),
    ("3", "s4", "2024-01-08 08:00:00", "purchase", "p1", "n/a", "success"),
    ("", "s5", "2024-01-08 09:00:00", "page_view", "", "", ""),
    ("4", "s5", "2024-01-08 09:01:00", "", "", "", ""),
    ("4", "s5", "2024-01-08 09:02:00", "add_to_cart", "", "", ""),
    ("4", "s5", "2024-01-08 09:03:00", "purchase", "p1", "", "success"),
]


@pytest.fixture()
def hand_bronze(spark):
    lines = spark.createDataFrame(
        [(1, i + 1, *row) for i, row in enumerate(HAND_LINES)],
        "file_id long, line_no long, " + ", ".join(f"{c} string" for c in RAW_FIELDS),
    )
    files = spark.createDataFrame(
        [(1, "web/collector-0000/2024-01-08.csv", "web", dt.date(2024, 1, 9), dt.datetime(2024, 1, 9, 1), 17)],
        "file_id long, file_name string, source_system string, batch_date date, received_at timestamp_ntz, declared_rows long",
    )
    return feed.bronze_from_feed(lines, files)


def test_rules_keep_thirteen_rows(hand_bronze):
    silver = clean.clean(hand_bronze)
    assert silver.count() == 13
    rules = {r["rule"]: r["n"] for r in clean.rejected(hand_bronze).groupBy("rule").agg(F.count("*").alias("n")).collect()}
    assert rules == {"missing_user": 1, "missing_event_type": 1, "missing_product": 1, "missing_amount": 1}
    parsed = silver.where(F.col("user_id") == "3").select("timestamp", "amount").collect()
    assert sorted((r["timestamp"] is None, r["amount"] is None) for r in parsed) == [(False, True), (True, True)]


def test_star_on_hand_feed(hand_bronze):
    silver = clean.clean(hand_bronze)
    users = {r["user_id"]: r["total_events"] for r in star.dim_users(silver).collect()}
    assert users == {"1": 6, "2": 2, "3": 2, "10": 2}
    assert star.dim_sessions(silver).count() == 6
    assert star.dim_products(silver).count() == 3
    assert star.dim_event_types(silver).count() == 5
    times = star.dim_time(silver).collect()
    assert len(times) == 12
    assert [r["is_weekend"] for r in times if r["timestamp"] is None] == [0]
    fact = star.fact_events(silver, num_partitions=3)
    assert sorted(r["event_id"] for r in fact.collect()) == list(range(1, 14))
    # Rows in input order (first 13 lines) get these ids under the time-first order.
    ids = {
        (r["user_id"], r["session_id"], r["timestamp"], r["event_type"]): r["event_id"] for r in fact.collect()
    }
    first = ids[("3", "s4", None, "product_view")]
    assert first == 1


def test_reports_on_hand_feed(hand_bronze):
    fact = star.fact_events(clean.clean(hand_bronze), num_partitions=2)
    funnel = reports.conversion_funnel(fact).first()
    assert tuple(funnel) == (3, 2, 3, 66.67, 150.0, 100.0)
    top = [tuple(r) for r in reports.top_products(fact).collect()]
    assert top == [("p1", 3, 75.0, 2, 2), ("p2", 1, 25.0, 0, 1)]
    metrics = reports.purchase_metrics(reports.user_purchases(fact)).first()
    assert tuple(metrics) == (2, 1, 50.0, Decimal("40.50"), 20.25, 10.25, 1.5)


def test_numbering_matches_global_row_number(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", None]), rnd.randint(0, 5), rnd.choice([None, 1.5, 2.5])) for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, n int, v double")
    order = ["k", "n", "v"]
    want = df.withColumn("row_index", F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])))
    for parts in (1, 3, 16):
        got = numbering.number_rows(df, order, num_partitions=parts)
        # Equal rows are interchangeable, so compare the row found at each number.
        assert {r["row_index"]: tuple(r[c] for c in order) for r in got.collect()} == {
            r["row_index"]: tuple(r[c] for c in order) for r in want.collect()
        }


def test_half_up_ratios_are_exact(spark):
    rnd = random.Random(11)
    pairs = [(rnd.randint(-10**6, 10**6), rnd.randint(1, 10**5)) for _ in range(300)] + [(1, 8), (5, 400), (-1, 8)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", half_up_pct("n", "d").alias("p"), mean_half_up("n", "d", total_places=2).alias("m")).collect()
    for r in got:
        exact = (Decimal(100 * r["n"]) / Decimal(r["d"])).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert r["p"] == float(exact)
        money = (Decimal(r["n"]) / Decimal(r["d"])).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert r["m"] == float(money)


def _rows(df, cols):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.select(*cols).collect())


def test_incremental_silver_equals_rebuild_and_replays(spark, tiny_dir, scratch):
    bronze = feed.bronze_from_feed(feed.read_feed_lines(spark, tiny_dir), feed.read_feed_files(spark, tiny_dir))
    landing.write_bronze(bronze, f"{scratch}/bronze")
    full = layers.silver_rebuild(spark, f"{scratch}/bronze", f"{scratch}/silver_full")
    dates = [r["ingestion_date"] for r in bronze.select("ingestion_date").distinct().collect()]
    layers.silver_incremental(spark, f"{scratch}/bronze", f"{scratch}/silver_inc", dates)
    again = layers.silver_incremental(spark, f"{scratch}/bronze", f"{scratch}/silver_inc", dates[:2])
    cols = [c for c in full.columns if c != "ingestion_timestamp"]
    assert _rows(again, cols) == _rows(full, cols)


def test_named_date_without_rows_is_cleared(spark, scratch):
    rows = [("1", "s", "2024-01-01 00:00:00", "page_view", None, None, None, dt.datetime(2024, 1, 2), "f.csv", dt.date(2024, 1, 2))]
    schema = ", ".join(f"{c} string" for c in RAW_FIELDS) + ", ingestion_timestamp timestamp, source_file string, ingestion_date date"
    landing.write_bronze(spark.createDataFrame(rows, schema), f"{scratch}/bronze")
    layers.silver_incremental(spark, f"{scratch}/bronze", f"{scratch}/silver", [dt.date(2024, 1, 2)])
    # The batch is re-landed with only a rejected row (no user): its silver partition must empty.
    bad = [(None, *rows[0][1:])]
    landing.write_bronze(spark.createDataFrame(bad, schema), f"{scratch}/bronze", "replace", [dt.date(2024, 1, 2)])
    out = layers.silver_incremental(spark, f"{scratch}/bronze", f"{scratch}/silver", [dt.date(2024, 1, 2)])
    assert out.count() == 0


def test_csv_landing_keeps_text_and_replace_is_idempotent(spark, scratch):
    batch = os.path.join(scratch, "landing", "2024-01-09")
    for delivery in (1, 2):
        path = os.path.join(batch, f"delivery={delivery}", "web", "collector-0000", "2024-01-08.csv")
        os.makedirs(os.path.dirname(path))
        with open(path, "w") as fh:
            fh.write(",".join(RAW_FIELDS) + "\n")
            fh.write(' 10,s1,2024-01-08 10:00:00,Purchase ,p1,"1,012.50",SUCCESS\n')
            fh.write("0,,,page_view,,,\n")
    counts = landing.land_batch(spark, batch, f"{scratch}/bronze", "2024-01-09").first()
    assert counts["landed_rows"] == 4
    landing.land_batch(spark, batch, f"{scratch}/bronze", "2024-01-09", mode="replace")
    landing.land_batch(spark, batch, f"{scratch}/bronze", "2024-01-09", mode="replace")
    bronze = spark.read.parquet(f"{scratch}/bronze")
    assert bronze.count() == 4
    first = bronze.where(F.col("UserID") == " 10").first()
    assert (first["EventType"], first["Amount"], first["source_file"]) == ("Purchase ", "1,012.50", "web/collector-0000/2024-01-08.csv")
    assert bronze.where(F.col("SessionID").isNull()).count() == 2


def test_users_upsert_ignores_replays(spark, tiny_dir, scratch):
    bronze = feed.bronze_from_feed(feed.read_feed_lines(spark, tiny_dir), feed.read_feed_files(spark, tiny_dir))
    landing.write_bronze(bronze, f"{scratch}/bronze")
    silver = layers.silver_rebuild(spark, f"{scratch}/bronze", f"{scratch}/silver")
    dates = sorted(r["ingestion_date"] for r in silver.select("ingestion_date").distinct().collect())
    half = len(dates) // 2
    layers.users_dim_upsert(spark, f"{scratch}/silver", f"{scratch}/users", dates[:half])
    layers.users_dim_upsert(spark, f"{scratch}/silver", f"{scratch}/users", dates[half:])
    out = layers.users_dim_upsert(spark, f"{scratch}/silver", f"{scratch}/users", dates[:1])
    want = star.dim_users(silver)
    assert _rows(out, want.columns) == _rows(want, want.columns)


def test_fact_order_columns_are_the_numbering_order():
    assert FACT_ORDER == ["timestamp", "user_id", "session_id", "event_type", "product_id", "amount", "outcome"]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_results_do_not_depend_on_session_time_zone(spark, tiny_dir, zone):
    from eventmart.operators import activity
    from eventmart.plans import jobs
    from tests.compare import assert_same_rows, duck

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        con = duck(tiny_dir)
        assert_same_rows(jobs.hourly_traffic_profile_job(spark, tiny_dir), con, activity.HOURLY_TRAFFIC_PROFILE_SQL)
        assert_same_rows(jobs.daily_kpis_job(spark, tiny_dir), con, activity.DAILY_KPIS_SQL)
        assert_same_rows(jobs.fact_events_job(spark, tiny_dir), con, star.FACT_EVENTS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_running_total_counts_all_earlier_ranges(spark):
    df = spark.range(500).selectExpr("id AS k", "IF(id % 7 = 0, NULL, id % 5) AS v")
    numbered = numbering.number_rows(df, ["k"], "n", keep_ranges=True, num_partitions=5)
    got = {r["k"]: r["t"] for r in numbering.running_total(numbered, "v", "t").collect()}
    total = 0
    for k in range(500):
        total += 0 if k % 7 == 0 else k % 5
        assert got[k] == total


def test_running_max_matches_window(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([None, rnd.randint(0, 1000)])) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, v int")
    numbered = numbering.number_rows(df, ["k"], "n", 0, num_partitions=7, keep_ranges=True)
    got = {r["k"]: r["m"] for r in numbering.running_max(numbered, "v", "m").collect()}
    best, want = None, {}
    for k, v in rows:
        if v is not None:
            best = v if best is None else max(best, v)
        want[k] = best
    assert got == want


def _session_brute_force(rows):
    """Transitions and purchase paths by walking each session's rows in order, in plain Python."""
    by_unit = {}
    for r in sorted(rows, key=lambda r: (r["session_id"], r["user_id"], r["timestamp"], r["event_type"], r["product_id"] or "")):
        by_unit.setdefault((r["session_id"], r["user_id"]), []).append(r)
    transitions, paths = {}, {}
    for seq in by_unit.values():
        for a, b in zip(seq, seq[1:]):
            transitions[(a["event_type"], b["event_type"])] = transitions.get((a["event_type"], b["event_type"]), 0) + 1
        for i, r in enumerate(seq):
            if r["event_type"] != "purchase":
                continue
            path = " > ".join(x["event_type"] for x in seq[max(0, i - 3) : i])
            views = [x for x in seq[:i] if x["event_type"] == "product_view"]
            hit = bool(views) and views[-1]["product_id"] == r["product_id"]
            n, m = paths.get(path, (0, 0))
            paths[path] = (n + 1, m + int(hit))
    return transitions, paths


def test_session_sequences_with_one_huge_session(spark):
    from eventmart.operators import journeys

    rnd = random.Random(17)
    types = ["page_view", "product_view", "add_to_cart", "purchase"]
    rows = []
    base = dt.datetime(2026, 3, 1)
    # Made-up sessions: one holds about a third of all rows, the rest are small.
    for s in range(60):
        size = 400 if s == 0 else rnd.randint(1, 12)
        for i in range(size):
            rows.append(
                {
                    "user_id": f"u{s % 7}",
                    "session_id": f"s{s}",
                    "timestamp": base + dt.timedelta(minutes=i),
                    "event_type": rnd.choice(types),
                    "product_id": f"p{rnd.randint(1, 5)}",
                    "amount": Decimal("1.00"),
                    "outcome": None,
                }
            )
    schema = "user_id string, session_id string, timestamp timestamp_ntz, event_type string, product_id string, amount decimal(18,2), outcome string"
    fact = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
    transitions, paths = _session_brute_force(rows)
    got_t = {(r["from_type"], r["to_type"]): r["transitions"] for r in journeys.event_transitions(fact).collect()}
    got_p = {r["path"]: (r["purchases"], r["last_view_matches"]) for r in journeys.purchase_paths(fact).collect()}
    assert got_t == transitions
    assert got_p == paths


def test_incremental_reads_only_named_partitions(spark, tiny_dir, scratch):
    bronze = feed.bronze_from_feed(feed.read_feed_lines(spark, tiny_dir), feed.read_feed_files(spark, tiny_dir))
    landing.write_bronze(bronze, f"{scratch}/bronze")
    scan = landing.read_bronze(spark, f"{scratch}/bronze", ["2026-03-10"])
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingestion_date" in plan and "2026-03-10" in plan
    assert {r["ingestion_date"] for r in scan.select("ingestion_date").distinct().collect()} <= {dt.date(2026, 3, 10)}


def test_users_upsert_survives_an_unrecorded_merge(spark, tiny_dir, scratch):
    bronze = feed.bronze_from_feed(feed.read_feed_lines(spark, tiny_dir), feed.read_feed_files(spark, tiny_dir))
    landing.write_bronze(bronze, f"{scratch}/bronze")
    silver = layers.silver_rebuild(spark, f"{scratch}/bronze", f"{scratch}/silver")
    dates = sorted(r["ingestion_date"] for r in silver.select("ingestion_date").distinct().collect())
    layers.users_dim_upsert(spark, f"{scratch}/silver", f"{scratch}/users", dates[:3])
    # A merge that wrote its folder and died before recording it leaves a stray folder.
    star.dim_users(silver.where(F.col("ingestion_date") == dates[0])).write.parquet(f"{scratch}/users/v000002-stray")
    out = layers.users_dim_upsert(spark, f"{scratch}/silver", f"{scratch}/users", dates)
    want = star.dim_users(silver)
    assert _rows(out, want.columns) == _rows(want, want.columns)


def _python_time(text):
    """The accepted time shapes, parsed with the standard library (None when not accepted)."""
    import re

    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?", text):
        return None
    date, clock = text[:10], text[11:]
    whole, _, fraction = clock.partition(".")
    try:
        value = dt.datetime.strptime(f"{date} {whole}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return value.replace(microsecond=int(fraction.ljust(6, "0")) if fraction else 0)


def _python_amount(text):
    import re

    if text is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", text):
        return None
    return Decimal(text).quantize(Decimal("0.01"))


def test_parsers_match_a_plain_python_parser(spark):
    from eventmart.functions.parsing import parse_amount, parse_timestamp

    rnd = random.Random(23)
    pieces = ["2026", "-", "03", "02", "13", "29", "30", "31", " ", "T", "23", "24", "59", "60", ":", ".", "5", "123456",
              "1234567", "0", "00", "x", "/", "+", "Z", "  ", ""]
    times = ["2026-03-01 10:00:00", "2026-03-01T10:00:00.5", "2024-02-29 00:00:00", "2026-02-29 00:00:00", "2024",
             "2026-03-01", " 2026-03-01 10:00:00", "2026-03-01 10:00:00 ", "1970-01-01 00:00:00", "NaN", None, ""]
    for _ in range(400):
        times.append("".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 12))))
        times.append(
            f"{rnd.randint(1990, 2030)}-{rnd.randint(0, 13):02d}-{rnd.randint(0, 32):02d}"
            f"{rnd.choice([' ', 'T', '_'])}{rnd.randint(0, 25):02d}:{rnd.randint(0, 61):02d}:{rnd.randint(0, 61):02d}"
            + rnd.choice(["", ".", ".1", ".123456", ".1234567"])
        )
    amounts = ["10.00", "-5.00", "0.50", "1,012.50", "n/a", "", None, "1.", ".5", "1.234", "007", "-0", " 1.00"]
    amounts += [f"{rnd.choice(['', '-'])}{rnd.randint(0, 10**6)}{rnd.choice(['', '.1', '.25', '.999'])}" for _ in range(200)]
    df = spark.createDataFrame([(t, a) for t, a in zip(times, amounts * (len(times) // len(amounts) + 1))], "t string, a string")
    for r in df.select("t", "a", parse_timestamp("t").alias("pt"), parse_amount("a").alias("pa")).collect():
        assert r["pt"] == _python_time(r["t"]), r["t"]
        assert r["pa"] == _python_amount(r["a"]), r["a"]


def test_refresh_stops_at_a_failed_step(spark, tiny_dir, scratch):
    bronze = feed.bronze_from_feed(feed.read_feed_lines(spark, tiny_dir), feed.read_feed_files(spark, tiny_dir))
    # A batch whose rows cannot be produced: landing fails, so nothing after it may run.
    broken = bronze.withColumn("UserID", F.raise_error(F.lit("unreadable delivery")).cast("string"))
    with pytest.raises(Exception, match="unreadable delivery"):
        layers.refresh_batch(spark, broken, "2026-03-10", f"{scratch}/bronze", f"{scratch}/silver", f"{scratch}/gold")
    assert not os.path.exists(f"{scratch}/silver") and not os.path.exists(f"{scratch}/gold")


def test_report_suite_fails_when_a_report_fails(spark, scratch):
    tables = {
        "ok": spark.range(3).toDF("n"),
        # Made-up failing report: its rows cannot be computed.
        "broken": spark.range(3).select(F.raise_error(F.lit("report failed")).cast("long").alias("n")),
    }
    with pytest.raises(Exception, match="report failed"):
        layers.write_tables(tables, f"{scratch}/reports", "report")
