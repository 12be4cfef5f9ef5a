"""Open failed purchases and segment moves on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

from eventmart.operators import customers, reports, winback
from eventmart.plans import jobs

FACT = "user_id string, product_id string, event_type string, timestamp timestamp_ntz, amount decimal(18,2), outcome string"


def _at(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


def test_only_failures_without_a_later_success_are_open(spark):
    rows = [
        ("u", "p", "purchase", _at(1), 5, "success"),  # before the failures
        ("u", "p", "purchase", _at(2), 7, "failure"),
        ("u", "p", "purchase", _at(3), None, "FAILURE"),
        ("u", "p", "purchase", _at(3), 9, "failure"),
        ("u", "p", "purchase", _at(3), 9, "failure"),
        ("u", "p", "purchase", _at(4), 9, None),
        ("v", "p", "purchase", _at(2), 7, "failure"),
        ("v", "p", "purchase", _at(2), 7, "Success"),  # at the same moment
        ("w", "p", "purchase", _at(2), None, "failure"),
        ("w", "q", "purchase", _at(3), 7, "success"),  # another product
        (" NULL", "p", "purchase", _at(2), 7, "failure"),
        ("x", "p", "add_to_cart", _at(2), 7, "failure"),
        ("x", "p", "purchase", None, 7, "failure"),
    ]
    rows = [(*r[:4], None if r[4] is None else Decimal(r[4]), r[5]) for r in rows]
    got = winback.unrecovered_purchases(spark.createDataFrame(rows, FACT)).collect()
    assert sorted(map(tuple, got)) == [
        ("u", "p", 2, _at(2), _at(3), Decimal("9.00")),
        ("w", "p", 1, _at(2), _at(2), None),
    ]
    assert winback.unrecovered_purchases(spark.createDataFrame([], FACT)).count() == 0


def test_a_review_day_agrees_with_the_segments_of_the_rows_before_it(spark, odd_dir):
    fact = jobs.fact_rows_of(spark, odd_dir).cache()
    day = dt.date(2026, 4, 10)
    history = winback.segment_history(fact).where(f"valid_from <= '{day}' AND coalesce(valid_to > '{day}', true)")
    want = customers.rfm_segments(reports.user_purchases(fact.where(f"timestamp < '{day}'")), as_of=day)
    got = {r["user_id"]: r["segment"] for r in history.collect()}
    assert got and got == {r["user_id"]: r["segment"] for r in want.collect()}
