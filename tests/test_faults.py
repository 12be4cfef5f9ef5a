"""The landing reader and the quality checks on rows made up to be faulty."""

import os

from pyspark.sql import functions as F

from eventmart.operators import quality, star
from eventmart.sources import landing


def test_landed_text_keeps_quotes_and_file_name(spark, scratch):
    path = os.path.join(scratch, "2024-01-09", "delivery=1", "web", "a+b.csv")
    os.makedirs(os.path.dirname(path))
    with open(path, "w") as f:  # made-up event with quotes, a comma and a backslash
        f.write('UserID,SessionID,Timestamp,EventType,ProductID,Amount,Outcome\n7,"a""b,c",t,search,x\\y,1,ok\n')
    row = landing.read_landed_csv(spark, os.path.join(scratch, "2024-01-09")).first()
    assert (row["SessionID"], row["ProductID"], row["Outcome"]) == ('a"b,c', "x\\y", "ok")
    assert row["source_file"] == "web/a+b.csv"


def test_short_file_delivered_twice_is_short_twice(spark):
    files = spark.createDataFrame([(1, 3), (2, 3), (3, 2), (4, None)], "file_id long, declared_rows long")
    lines = spark.createDataFrame([(1,), (1,), (2,), (2,), (3,), (3,), (4,)], "file_id long")
    assert sorted(r["file_id"] for r in quality.short_files(lines, files).collect()) == [1, 2]


def test_foreign_keys_find_missing_dimension_rows(spark):
    rows = [("u1", "s1", "p1", "search", None, None, "2024-01-01 00:00:00"), ("u2", "s2", "p2", "login", None, None, "2024-01-02 00:00:00")]
    silver = spark.createDataFrame(
        rows, "user_id string, session_id string, product_id string, event_type string, amount decimal(18,2), outcome string, timestamp string"
    ).withColumn("timestamp", F.to_timestamp_ntz("timestamp"))
    built = star.dimensions(silver) | {"events": star.fact_rows(silver)}
    assert quality.dq_foreign_keys(built).agg(F.sum("orphan_rows")).first()[0] == 0
    built["users"] = built["users"].where("user_id <> 'u2'")
    assert quality.dq_foreign_keys(built).agg(F.sum("orphan_rows")).first()[0] == 1


def test_dimensions_number_nothing(spark, monkeypatch):
    monkeypatch.setattr(star, "number_rows", lambda *a, **k: 1 / 0)
    silver = spark.createDataFrame([], "user_id string, session_id string, product_id string, event_type string, timestamp timestamp_ntz")
    assert len(star.dimensions(silver)) == 5


def test_a_damaged_star_is_found_out(spark):
    # Made-up star: ids 2 and 4 of the fact are lost, id 3 came twice, and one user is held twice.
    rows = [("u1", "s1", "p1", "search", t) for t in range(1, 5)] + [("u2", None, None, "login", 5)]
    silver = spark.createDataFrame(
        [(*r[:4], None, None, f"2024-01-0{r[4]} 00:00:00") for r in rows],
        "user_id string, session_id string, product_id string, event_type string, amount decimal(18,2), outcome string, timestamp string",
    ).withColumn("timestamp", F.to_timestamp_ntz("timestamp"))
    built = star.build_star(silver)
    assert [r["passed"] for r in quality.star_faults(built).collect()] == [True] * 6
    fact = built["events"]
    built["events"] = fact.where("event_id NOT IN (2, 4)").union(fact.where("event_id = 3"))
    built["users"] = built["users"].union(built["users"].where("user_id = 'u1'"))
    built["products"] = built["products"].limit(0)
    integrity = quality.dq_fact_integrity(built["events"]).first()
    assert (integrity["fact_rows"], integrity["duplicate_ids"], integrity["missing_ids"]) == (4, 1, 2)
    found = {r["table_name"]: tuple(r)[1:] for r in quality.star_faults(built).collect()}
    assert found["events"] == (1, 2, 0, False) and found["users"] == (1, 0, 0, False)
    assert found["products"] == (0, 1, 3, False) and found["sessions"] == (0, 0, 0, True)


def test_landing_reports_the_rows_of_each_batch(spark, scratch):
    for day, lines in (("2024-01-09", 3), ("2024-01-10", 0)):
        path = os.path.join(scratch, "zone", day, "delivery=1", "web", "a.csv")
        os.makedirs(os.path.dirname(path))
        with open(path, "w") as f:  # made-up events
            f.write("UserID,SessionID,Timestamp,EventType,ProductID,Amount,Outcome\n" + "7,s,t,search,,,\n" * lines)
    landed = landing.land_zone(spark, f"{scratch}/zone", f"{scratch}/bronze")
    assert {str(r["ingestion_date"]): r["landed_rows"] for r in landed.collect()} == {"2024-01-09": 3, "2024-01-10": 0}
    assert spark.read.parquet(f"{scratch}/bronze").count() == 3
