"""Product lists: what they may hold, how they are ranked, and how often they are right."""

import datetime as dt

from eventmart.operators import recommendations
from eventmart.plans import jobs

CUTOFF = dt.date(2026, 4, 24)
FACT = "user_id string, session_id string, event_type string, product_id string, timestamp timestamp_ntz"


def _views(spark, seen, day=1):
    """Made-up product views; one session per customer."""
    rows = [(user, f"s{user}", "product_view", p, dt.datetime(2026, 4, day)) for user, products in seen.items() for p in products]
    return spark.createDataFrame(rows, FACT)


def _lists(df):
    out = {}
    for r in df.orderBy("user_id", "rank").collect():
        out.setdefault(r["user_id"], []).append(r["product_id"])
    return out


def test_products_viewed_together_come_first(spark):
    # 40 customers view A with B, 41 view C with D; the last two have seen one product each.
    seen = {f"ab{i}": "AB" for i in range(40)} | {f"cd{i}": "CD" for i in range(41)} | {"x": "A", "y": "C"}
    fact = _views(spark, seen)
    assert _lists(recommendations.bestseller_lists(fact, CUTOFF))["x"] == ["C", "D", "B"]
    lists = _lists(recommendations.recommend_products(fact, CUTOFF))
    assert lists["x"] == ["B", "C", "D"]
    assert lists["y"] == ["D", "A", "B"]
    assert _lists(recommendations.recommend_products(fact, CUTOFF, k=1))["x"] == ["B"]


def test_placeholders_and_later_views_are_not_used(spark):
    fact = _views(spark, {"1": "A", "2": "B", " NULL ": "C", "0": "D"}).union(_views(spark, {"1": "E", "3": "A"}, day=24))
    lists = recommendations.recommend_products(fact, CUTOFF)
    assert _lists(lists) == {"1": ["B"], "2": ["A"]}
    assert recommendations.hit_share(lists, fact, CUTOFF) == 0.0  # customer 1 went on to E
    assert recommendations.hit_share(lists, fact.union(_views(spark, {"2": "A"}, day=25)), CUTOFF) == 0.5


def test_lists_hit_as_often_as_bestsellers(spark, small_dir):
    fact = jobs.fact_rows_of(spark, small_dir)
    lists = jobs.product_recommendations_job(spark, small_dir)
    seen = recommendations.known_views(fact).where("timestamp < DATE '2026-04-24'").select("user_id", "product_id")
    assert lists.join(seen, ["user_id", "product_id"], "left_semi").count() == 0
    assert lists.groupBy("user_id").count().where("count <> 10").count() == 0
    plain = recommendations.hit_share(recommendations.bestseller_lists(fact, CUTOFF), fact, CUTOFF)
    assert recommendations.hit_share(lists, fact, CUTOFF) >= 0.9 * plain > 0
