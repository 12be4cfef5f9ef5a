"""Customers to win back: purchases that failed for good, and moves between customer segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.operators.customers import RFM_DEFAULT_SEGMENT, RFM_SEGMENTS
from eventmart.operators.identity import PLACEHOLDERS
from eventmart.operators.star import with_star
from eventmart.schema import PURCHASE


def unrecovered_purchases(fact: DataFrame) -> DataFrame:
    """Per user and product: failed purchases that no success followed, and the amount of the latest.

    A success at the same moment counts as one that followed. Outcomes compare without regard to
    case; rows with another outcome or no timestamp are ignored, and so are placeholder users.
    Repeated rows change nothing: attempts are counted by their moment, and the greatest amount
    stands where the latest moment has several.
    """
    named = ~F.lower(F.trim("user_id")).isin(PLACEHOLDERS)
    tried = fact.where((F.col("event_type") == PURCHASE) & F.col("timestamp").isNotNull() & named)
    of_outcome = lambda outcome: tried.where(F.lower("outcome") == outcome)
    pair = ["user_id", "product_id"]
    succeeded = of_outcome("success").groupBy(pair).agg(F.max("timestamp").alias("last_success"))
    failed = of_outcome("failure").groupBy(*pair, "timestamp").agg(F.max("amount").alias("amount"))
    still_open = F.col("last_success").isNull() | (F.col("timestamp") > F.col("last_success"))
    return failed.join(succeeded, pair, "left").where(still_open).groupBy(pair).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("timestamp").alias("first_failed_at"),
        F.max("timestamp").alias("last_failed_at"),
        F.max_by("amount", "timestamp").alias("amount_at_stake"),
    )


def _score(value: str) -> F.Column:
    """1 to 5 by the share of the review day's buyers with a smaller ``value``; one row per value and day comes in."""
    day = Window.partitionBy("review_day")
    smaller = F.sum("buyers").over(day.orderBy(value)) - F.col("buyers")
    return F.lit(1) + F.floor(5 * smaller / F.sum("buyers").over(day))


def segment_history(
    fact: DataFrame, first_review=dt.date(2026, 3, 6), last_review=dt.date(2026, 5, 1), days_between: int = 7
) -> DataFrame:
    """The segments that each buyer went through, as seen on regular review days.

    On a review day every user with an earlier purchase of a positive amount is in the segment that
    ``rfm_segments`` would give with only the rows before that day. Each run of days in one segment is
    a row: valid from its first review day to that of the next run, which is NULL for the latest.

    Purchases are counted per user and week before they are carried to later review days, and scores
    are ranks among the distinct values of a day, so no task sees all buyers or all rows of one.
    """
    count = (last_review - first_review).days // days_between + 1
    reviews = F.array(*[F.lit(first_review + dt.timedelta(days_between * i)) for i in range(count)])
    bought_on = F.to_date("timestamp")
    weekly = (
        fact.where((F.col("event_type") == PURCHASE) & (F.col("amount") > 0))
        .groupBy("user_id", F.array_min(F.filter(reviews, lambda day: day > bought_on)).alias("counted_from"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.max(bought_on).alias("last_day"))
    )
    buyers = (
        weekly.withColumn("review_day", F.explode(F.filter(reviews, lambda day: day >= F.col("counted_from"))))
        .groupBy("user_id", "review_day")
        .agg(F.sum("purchases").alias("purchases"), F.max("last_day").alias("last_day"))
    )
    for value, score in (("last_day", "r_score"), ("purchases", "f_score")):
        sizes = buyers.groupBy("review_day", value).agg(F.count(F.lit(1)).alias("buyers"))
        buyers = buyers.join(sizes.select("review_day", value, _score(value).alias(score)), ["review_day", value])
    names = [F.when(rule(F.col("r_score"), F.col("f_score")), F.lit(name)) for name, rule in RFM_SEGMENTS]
    named = buyers.select("user_id", "review_day", F.coalesce(*names, F.lit(RFM_DEFAULT_SEGMENT)).alias("segment"))

    of_user = Window.partitionBy("user_id").orderBy("review_day")  # as many rows as there are review days
    runs = named.withColumn("previous_segment", F.lag("segment").over(of_user))
    runs = runs.where(F.col("previous_segment").isNull() | (F.col("previous_segment") != F.col("segment")))
    return runs.select(
        "user_id",
        F.col("review_day").alias("valid_from"),
        F.lead("review_day").over(of_user).alias("valid_to"),
        "segment",
        "previous_segment",
    )


# Reference SQL (DuckDB) over the delivery-log tables ---------------------------------------

UNRECOVERED_PURCHASES_SQL = with_star(
    """, p AS (SELECT user_id, product_id, timestamp AS moment, amount, lower(outcome) AS o FROM fact
       WHERE event_type = 'purchase' AND timestamp IS NOT NULL AND lower(trim(user_id)) NOT IN ('0', '0.0', 'null')),
f AS (SELECT * FROM p WHERE o = 'failure' AND NOT EXISTS (SELECT 1 FROM p AS s WHERE s.o = 'success' AND s.moment >= p.moment
        AND s.user_id = p.user_id AND s.product_id IS NOT DISTINCT FROM p.product_id)),
g AS (SELECT user_id, product_id, count(DISTINCT moment) AS attempts, min(moment) AS first_failed_at, max(moment) AS last_failed_at
      FROM f GROUP BY ALL)
SELECT g.*, (SELECT max(amount) FROM f WHERE f.user_id = g.user_id AND f.moment = g.last_failed_at
             AND f.product_id IS NOT DISTINCT FROM g.product_id) AS amount_at_stake FROM g"""
)

SEGMENT_HISTORY_SQL = with_star(
    """, d AS (SELECT CAST(DATE '2026-03-06' + CAST(7 * i AS INTEGER) AS DATE) AS day FROM range(9) AS r(i)),
b AS (SELECT day, user_id, max(CAST(timestamp AS DATE)) AS last_day, count(*) AS n FROM fact JOIN d ON timestamp < day
      WHERE event_type = 'purchase' AND amount > 0 GROUP BY ALL),
w AS (SELECT *, 1 + 5 * (rank() OVER (PARTITION BY day ORDER BY last_day) - 1) // count(*) OVER (PARTITION BY day) AS r,
             1 + 5 * (rank() OVER (PARTITION BY day ORDER BY n) - 1) // count(*) OVER (PARTITION BY day) AS f FROM b),
s AS (SELECT user_id, day, CASE WHEN r >= 4 AND f >= 4 THEN 'champion' WHEN r <= 2 AND f >= 3 THEN 'at_risk'
        WHEN f >= 4 THEN 'loyal' WHEN r >= 4 THEN 'recent' WHEN r <= 2 THEN 'dormant' ELSE 'regular' END AS segment FROM w),
c AS (SELECT *, lag(segment) OVER (PARTITION BY user_id ORDER BY day) AS previous_segment FROM s)
SELECT user_id, day AS valid_from, lead(day) OVER (PARTITION BY user_id ORDER BY day) AS valid_to, segment, previous_segment
FROM c WHERE previous_segment IS NULL OR previous_segment <> segment"""
)
