"""Linked customers, rebuilt sessions and product pairs on made-up rows, and groups against a plain search."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from eventmart.operators import baskets, identity, visits
from eventmart.plans import jobs


def _groups(rows):
    """The ids that can be reached from each id over shared sessions, by a plain search."""
    of_user, of_session = defaultdict(set), defaultdict(set)
    for user, session in rows:
        of_user[user]
        if session is not None:
            of_user[user].add(session)
            of_session[session].add(user)
    found = {}
    for start in of_user:
        if start not in found:
            group, open_ = {start}, [start]
            while open_:
                more = {u for s in of_user[open_.pop()] for u in of_session[s]} - group
                group |= more
                open_ += more
            found |= {u: (min(group), len(group)) for u in group}
    return found


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_linked_customers_equal_a_plain_search(spark, request, folder):
    silver = jobs.silver_of(spark, request.getfixturevalue(folder))
    rows = [tuple(r) for r in silver.select("user_id", "session_id").collect()]
    want = _groups([r for r in rows if r[0].strip(" ").lower() not in ("0", "0.0", "null")])
    got = identity.linked_customers(silver).collect()
    assert {r["user_id"]: (r["group_id"], r["group_size"]) for r in got} == want and len(got) == len(want)


def test_links_reach_over_other_customers(spark):
    rows = [("b", "1"), ("a", "1"), ("b", "2"), ("c", "2"), (" a", "3"), ("0", "3"), (" NULL ", "3"), ("d", None), ("e", None)]
    got = identity.linked_customers(spark.createDataFrame(rows, "user_id string, session_id string")).collect()
    assert sorted(map(tuple, got)) == [(" a", " a", 1), ("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1), ("e", "e", 1)]


@pytest.mark.parametrize("ranges", ["1", "7"])
def test_sessions_break_at_pauses_only(spark, ranges):
    at = lambda minute: dt.datetime(2026, 4, 1) + dt.timedelta(minutes=minute)
    rows = [("u", at(m), "a") for m in (0, 30, 30, 60)] + [("u", at(91), "b"), ("u", at(200), "b"), ("v", at(92), None), ("v", None, "c")]
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        fact = spark.createDataFrame(rows, "user_id string, timestamp timestamp_ntz, session_id string")
        got = sorted(map(tuple, visits.gap_sessions(fact).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == [
        ("u", at(0), at(60), 4, 1, 0, True),
        ("u", at(91), at(91), 1, 1, 1, False),
        ("u", at(200), at(200), 1, 1, 1, False),
        ("v", at(92), at(92), 1, 0, 0, False),
    ]


@pytest.mark.parametrize("tile", [512, 3])
def test_every_product_pair_is_counted(spark, tile):
    sessions = {("s", "u"): range(25), ("s", "v"): range(20, 30), ("t", "u"): [3], (None, "u"): range(5)}
    rows = [(*key, f"p{i}", "product_view") for key, products in sessions.items() for i in products for _ in range(2)]
    fact = spark.createDataFrame([*rows, ("s", "u", "other", "purchase")], "session_id string, user_id string, product_id string, event_type string")
    want = Counter(p for key, products in sessions.items() if key[0] for p in combinations(sorted(f"p{i}" for i in products), 2))
    got = baskets.product_pairs(fact, tile).collect()
    assert {(r["product_a"], r["product_b"]): r["sessions"] for r in got} == want
