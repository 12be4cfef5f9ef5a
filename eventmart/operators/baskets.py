"""Products viewed together, for cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.operators.components import staged
from eventmart.operators.star import with_star
from eventmart.schema import PRODUCT_VIEW

TILE = 512


def session_products(fact: DataFrame) -> DataFrame:
    """(session_id, user_id, product_id): each product that a session viewed, once, stored for several readers."""
    views = fact.where((F.col("event_type") == PRODUCT_VIEW) & F.col("session_id").isNotNull() & F.col("product_id").isNotNull())
    return staged(views.select("session_id", "user_id", "product_id").distinct(), "session-products")


def product_pairs(fact: DataFrame, tile: int = TILE) -> DataFrame:
    """(product_a, product_b, sessions): every two products that some session viewed, with the number of such sessions."""
    return pairs_in_sessions(session_products(fact), tile)


def pairs_in_sessions(seen: DataFrame, tile: int = TILE) -> DataFrame:
    """The same for the rows of ``session_products``.

    A session's products are cut into tiles of about ``tile``; every two tiles meet under a join key
    of their own, so a task pairs a bounded number of products however many one session has seen.
    Pairs are counted within each task before they are shuffled. No pair is left out.
    """
    session = ["session_id", "user_id"]
    sizes = seen.groupBy(*session).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / tile).cast("int")
    dealt = seen.join(sizes, session).select(
        F.struct(*session).alias("session"),
        "product_id",
        F.pmod(F.xxhash64("product_id"), tiles).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"),
    )
    a = dealt.toDF("session", "product_a", "own", "other")
    b = dealt.toDF("session", "product_b", "other", "own")  # a's tile asks for b's, and the other way round
    pairs = a.join(b, ["session", "own", "other"]).where("product_a < product_b")
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sessions"))


# Reference SQL (DuckDB) over the delivery-log tables.
PRODUCT_PAIRS_SQL = with_star(
    """, v AS (SELECT DISTINCT session_id, user_id, product_id FROM silver
             WHERE event_type = 'product_view' AND session_id IS NOT NULL AND product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sessions
FROM v a JOIN v b ON a.session_id = b.session_id AND a.user_id = b.user_id AND a.product_id < b.product_id GROUP BY 1, 2"""
)
