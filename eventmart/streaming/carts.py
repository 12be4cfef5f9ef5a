"""A live list of products left in carts, neither bought nor removed.

The stream keeps, per session, product and day, the latest time of an addition and of a removal,
and per session and day the latest purchase. Maxima do not depend on the order of arrival, so late
rows may open or close a cart and repeated rows change nothing. They go to a change log; a product
is listed only while its last addition is later than whatever closes the cart, so it leaves the
list as soon as the closing event is logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators.star import with_star
from eventmart.schema import ADD_TO_CART, PURCHASE
from eventmart.streaming.aggregates import DEFAULT_SINCE, LATENESS, timed_events

REMOVE_FROM_CART = "remove_from_cart"


def cart_times(silver: DataFrame, since=DEFAULT_SINCE, lateness: str = LATENESS) -> DataFrame:
    """Latest addition, removal and purchase per day, session and product; a purchase closes carts of any product."""
    rows = timed_events(silver, since, lateness).where(F.col("session_id").isNotNull())
    rows = rows.where(F.col("event_type").isin(ADD_TO_CART, REMOVE_FROM_CART, PURCHASE))
    product = F.when(F.col("event_type") != PURCHASE, F.col("product_id"))
    at = lambda event_type: F.max(F.when(F.col("event_type") == event_type, F.col("timestamp")))
    return rows.groupBy(F.window("_event_time", "1 day"), "session_id", "user_id", product.alias("product_id")).agg(
        at(ADD_TO_CART).alias("added_at"), at(REMOVE_FROM_CART).alias("removed_at"), at(PURCHASE).alias("bought_at")
    )


def open_carts_table(spark: SparkSession, log_path: str) -> DataFrame:
    """The list as of the last logged change: (session_id, user_id, product_id, added_at)."""
    log = spark.read.parquet(log_path)
    session = ["session_id", "user_id"]
    bought = log.where("bought_at IS NOT NULL").groupBy(*session).agg(F.max("bought_at").alias("bought_at"))
    carts = log.where("product_id IS NOT NULL").groupBy(*session, "product_id").agg(
        F.max("added_at").alias("added_at"), F.max("removed_at").alias("removed_at")
    )
    still_open = "added_at > coalesce(removed_at, added_at - INTERVAL 1 DAY) AND added_at > coalesce(bought_at, added_at - INTERVAL 1 DAY)"
    return carts.join(bought, session, "left").where(still_open).select(*session, "product_id", "added_at")


# Reference SQL (DuckDB): the same list over the whole table at once.
OPEN_CARTS_SQL = with_star(
    """, s AS (SELECT * FROM silver WHERE session_id IS NOT NULL AND timestamp >= TIMESTAMP '2026-03-01 00:00:00'),
added AS (SELECT session_id, user_id, product_id, max(timestamp) AS added_at FROM s WHERE event_type = 'add_to_cart' GROUP BY ALL)
SELECT session_id, user_id, product_id, added_at FROM added a
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.session_id = a.session_id AND s.user_id = a.user_id AND s.timestamp >= a.added_at
                  AND (s.event_type = 'purchase' OR (s.event_type = 'remove_from_cart' AND s.product_id = a.product_id)))"""
)
