"""Erasing inactive customers, against reference SQL and by a second run."""

import pytest

from eventmart.operators import star
from eventmart.plans import erasure, jobs, layers
from eventmart.sources import landing
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_rows_left_match_reference(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(jobs.erase_inactive_users_job(spark, tables), duck(tables), erasure.ERASE_INACTIVE_SQL)


def test_a_second_run_removes_nothing(spark, tiny_dir, scratch):
    bronze, silver, gold = (f"{scratch}/{layer}" for layer in ("bronze", "silver", "gold"))
    landing.write_bronze(jobs.bronze_of(spark, tiny_dir), bronze)
    layers.silver_rebuild(spark, bronze, silver)
    layers.gold_publish(spark, silver, gold)
    people = erasure.inactive_people(spark.read.parquet(silver), "2026-03-15").collect()
    first = erasure.erase_inactive(spark, bronze, silver, gold, "2026-03-15").collect()
    again = erasure.erase_inactive(spark, bronze, silver, gold, "2026-03-15").collect()
    assert all(r["rows_after"] < r["rows_before"] for r in first if r["table_name"] in ("bronze", "silver", "users", "events"))
    assert all(r["rows_after"] == r["rows_before"] for r in again)
    left = {r[0] for r in spark.read.parquet(bronze).select(erasure.person("UserID")).distinct().collect()}
    assert people and not left & {r["person"] for r in people}
    assert spark.read.parquet(f"{gold}/users").count() == star.dim_users(spark.read.parquet(silver)).count()
