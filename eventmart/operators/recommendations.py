"""Products that customers are likely to view next, from their own and other customers' views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.operators.baskets import pairs_in_sessions, session_products
from eventmart.operators.components import staged
from eventmart.operators.identity import PLACEHOLDERS
from eventmart.operators.numbering import number_rows
from eventmart.schema import PRODUCT_VIEW

#: Products listed for each product as the ones most often viewed together with it.
PARTNERS = 20
#: Sessions added to a pair's observed and expected numbers, so that a few joint views prove little.
PRIOR = 10.0


def known_views(fact: DataFrame) -> DataFrame:
    """Dated product views of real customers; placeholder ids, blanks and case ignored, are left out."""
    return fact.where(
        (F.col("event_type") == PRODUCT_VIEW)
        & F.col("timestamp").isNotNull()
        & F.col("product_id").isNotNull()
        & ~F.lower(F.trim("user_id")).isin(PLACEHOLDERS)
    )


def _first(rows: DataFrame, by: str, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each ``by`` in ``order``, numbered in ``rank``."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= k)


def _seen(views: DataFrame, cutoff: dt.date) -> DataFrame:
    return views.where(F.col("timestamp") < F.lit(cutoff)).select("user_id", "product_id").distinct()


def _unseen_bestsellers(seen: DataFrame, popular: DataFrame, k: int) -> DataFrame:
    """(user_id, product_id, viewers, rank): the ``k`` most widely viewed products that each customer has not seen.

    Someone who has seen n products finds k new ones among the first n + k, so only those are
    looked up: the work grows with the views, not with customers times products.
    """
    places = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).select("user_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n") + k)).alias("place"))
    new = places.join(popular, "place").join(seen, ["user_id", "product_id"], "left_anti")
    return _first(new, "user_id", [F.col("place")], k).select("user_id", "product_id", "viewers", "rank")


def _popular(seen: DataFrame) -> DataFrame:
    """(product_id, viewers, place): products by number of customers, ties by product."""
    viewers = seen.groupBy("product_id").agg(F.count(F.lit(1)).alias("viewers"))
    return number_rows(viewers, [F.col("viewers").desc(), F.col("product_id").asc()], "place")


def bestseller_lists(fact: DataFrame, cutoff: dt.date, k: int = 10) -> DataFrame:
    """(user_id, rank, product_id): for each customer, the ``k`` unseen products that most customers viewed before ``cutoff``."""
    seen = staged(_seen(known_views(fact), cutoff), "seen-products")
    return _unseen_bestsellers(seen, _popular(seen), k).select("user_id", "rank", "product_id")


def _partners(views: DataFrame) -> DataFrame:
    """(product_id, partner, lift): for each product, those viewed together with it more often than chance explains.

    ``lift`` is the logarithm of observed over expected joint sessions.
    """
    in_session = session_products(views)
    per_product = staged(in_session.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")), "product-sessions")
    sessions = in_session.select("session_id", "user_id").distinct().count()
    pairs = staged(pairs_in_sessions(in_session), "product-pairs")
    both = pairs.select(F.col("product_a").alias("product_id"), F.col("product_b").alias("partner"), "sessions").union(
        pairs.select("product_b", "product_a", "sessions")
    )
    sized = both.join(per_product, "product_id").join(per_product.toDF("partner", "partner_n"), "partner")
    expected = F.col("n") * F.col("partner_n") / F.lit(float(max(sessions, 1)))
    lifted = sized.select("product_id", "partner", F.log((F.col("sessions") + PRIOR) / (expected + PRIOR)).alias("lift")).where("lift > 0")
    return _first(lifted, "product_id", [F.col("lift").desc(), F.col("partner")], PARTNERS).drop("rank")


def _best(scored: DataFrame, k: int) -> DataFrame:
    """Each customer's ``k`` products of highest ``score``, ties by product."""
    return _first(scored, "user_id", [F.round("score", 9).desc(), F.col("product_id")], k)


def _joint_candidates(seen: DataFrame, partners: DataFrame, popular: DataFrame, k: int) -> DataFrame:
    """(user_id, product_id, score): each customer's ``k`` best unseen partners of the products they have seen.

    Each product also leads to itself, which marks it as seen. So the many candidates of a
    customer are added up, filtered and ranked where the customer's views are, without another shuffle.
    """
    itself = popular.select("product_id", F.col("product_id").alias("partner"), F.lit(None).cast("double").alias("lift"))
    viewers = popular.select(F.col("product_id").alias("partner"), "viewers")
    leads = staged(partners.select("product_id", "partner", "lift").unionByName(itself).join(viewers, "partner"), "product-leads")
    sized = seen.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("user_id")))
    found = sized.join(leads, "product_id").groupBy("user_id", "partner").agg(
        F.sum("lift").alias("lift"), F.max("n").alias("n"), F.max("viewers").alias("viewers"), F.bool_or(F.col("lift").isNull()).alias("known")
    )
    scored = found.where("NOT known").select("user_id", F.col("partner").alias("product_id"), (F.log("viewers") + F.col("lift") / F.col("n")).alias("score"))
    return _best(scored, k).drop("rank")


def recommend_products(fact: DataFrame, cutoff: dt.date, k: int = 10) -> DataFrame:
    """(user_id, rank, product_id): ``k`` products for each customer that they had not viewed before ``cutoff``.

    Only views before ``cutoff`` are used. A product's score is the logarithm of its number of
    viewers, raised by how much more often than by chance it is viewed together with the
    customer's own products, on average over all of these. Candidates are the unseen bestsellers
    and the closest partners of the customer's products. Fewer than ``k`` products are listed only
    if no more are left; ties go by product.
    """
    views = known_views(fact).where(F.col("timestamp") < F.lit(cutoff))
    seen = staged(_seen(views, cutoff), "seen-products")
    popular = staged(_popular(seen), "popular-products").select("product_id", "viewers", "place")
    joint = _joint_candidates(seen, staged(_partners(views), "product-partners"), popular, k)
    best = _unseen_bestsellers(seen, popular, k).select("user_id", "product_id", F.log("viewers").alias("score"))
    # A bestseller that is also a partner counts with its higher score, the partner's.
    found = joint.unionByName(best).groupBy("user_id", "product_id").agg(F.max("score").alias("score"))
    return _best(found, k).select("user_id", "rank", "product_id")


def hit_share(lists: DataFrame, fact: DataFrame, cutoff: dt.date) -> float:
    """Share of customers whose list holds a product that they viewed for the first time from ``cutoff`` on.

    Judged are the customers of before ``cutoff`` who later view any product new to them; NaN if there are none.
    """
    views = known_views(fact)
    seen = _seen(views, cutoff)
    later = views.where(F.col("timestamp") >= F.lit(cutoff)).select("user_id", "product_id").distinct()
    new = later.join(seen.select("user_id").distinct(), "user_id", "left_semi").join(seen, ["user_id", "product_id"], "left_anti")
    listed = lists.select("user_id", "product_id", F.lit(1).alias("listed"))
    judged = new.join(listed, ["user_id", "product_id"], "left").groupBy("user_id").agg(F.count("listed").alias("hits"))
    share = judged.agg(F.avg((F.col("hits") > 0).cast("double"))).first()[0]
    return float("nan") if share is None else share
