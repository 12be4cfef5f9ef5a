"""Approximate reports: sketches with a stated error, cheap enough for frequent reruns.

Distinct users use HyperLogLog++ (``approx_count_distinct``), top products a frequent-items
sketch (``approx_top_k``), and order-value quantiles a Greenwald-Khanna summary
(``percentile_approx``). Each keeps a fixed-size summary per group, so memory does not grow
with the data and partial summaries merge across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.calendar import event_date
from eventmart.schema import PRODUCT_VIEW, PURCHASE


def approx_daily_users(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: estimated distinct users (relative standard deviation ``rsd``) and exact events."""
    return (
        fact.where(F.col("timestamp").isNotNull())
        .groupBy(event_date("timestamp").alias("date"))
        .agg(
            F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"),
            F.count(F.lit(1)).alias("events"),
        )
        .orderBy("date")
    )


def approx_top_products(fact: DataFrame, k: int = 10, items_tracked: int = 10000) -> DataFrame:
    """Estimated ``k`` most-viewed products from a frequent-items sketch of ``items_tracked`` slots.

    The sketch's count error is a small fraction of all views (about 3.5 / items_tracked of
    them), independent of the number of distinct products.
    """
    views = fact.where(F.col("event_type") == PRODUCT_VIEW).select("product_id")
    top = views.select(F.expr(f"approx_top_k(product_id, {int(k)}, {int(items_tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("product_id"), F.col("t.count").cast("double").alias("approx_views")
    )


def order_value_quantiles(
    fact: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate order-value quantiles over positive purchases; rank error at most N / accuracy."""
    buys = fact.where((F.col("event_type") == PURCHASE) & (F.col("amount") > 0))
    qs = [float(q) for q in quantiles]
    summary = buys.agg(
        F.percentile_approx(F.col("amount").cast("double"), qs, accuracy).alias("_values"),
        F.count(F.lit(1)).alias("purchases"),
    )
    return summary.select(
        F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("_i", "quantile"), "_values", "purchases"
    ).select(
        "quantile",
        F.when(F.col("purchases") > 0, F.col("_values")[F.col("_i")]).cast("double").alias("amount_value"),
        "purchases",
    )
