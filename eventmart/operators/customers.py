"""Customer analytics: RFM scores and segments, segment value, the CRM profile, clusters and churn.

Scores rank buyers against each other without a global window: buyers are counted per
distinct value first, so a value that most buyers share is one row, and a running total over
those counts in value order gives the number of strictly worse buyers.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.ratios import half_up_pct, mean_half_up, money_mean_sql, pct_sql, to_cents
from eventmart.operators.components import staged
from eventmart.operators.numbering import number_rows, running_total
from eventmart.operators.star import with_star
from eventmart.schema import MONEY_SUM_TYPE, PURCHASE

log = logging.getLogger(__name__)

# Segment names in the order they are tested, with their condition on the r and f scores.
RFM_SEGMENTS = [
    ("champion", lambda r, f: (r >= 4) & (f >= 4)),
    ("at_risk", lambda r, f: (r <= 2) & (f >= 3)),
    ("loyal", lambda r, f: f >= 4),
    ("recent", lambda r, f: r >= 4),
    ("dormant", lambda r, f: r <= 2),
]
RFM_DEFAULT_SEGMENT = "regular"


def _worse_counts(df: DataFrame, value: str, larger_is_worse: bool, out: str) -> DataFrame:
    """For each distinct ``value``, the number of rows strictly worse, as column ``out``."""
    order = F.col(value).desc() if larger_is_worse else F.col(value).asc()
    sizes = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    summed = running_total(number_rows(sizes, [order], "_pos", keep_ranges=True), "_rows", "_upto")
    return summed.select(value, (F.col("_upto") - F.col("_rows")).alias(out))


def _score(worse: str, buyers) -> F.Column:
    return (F.lit(1) + F.floor(F.lit(5) * F.col(worse) / buyers)).cast("int")


def rfm_segments(purchases: DataFrame, as_of=dt.date(2026, 5, 1)) -> DataFrame:
    """Recency, frequency and spend scores 1-5 per buyer and a named segment.

    A score is ``1 + floor(5 * w / B)`` with ``w`` the buyers strictly worse on that measure
    and ``B`` all buyers, so ties share a score.
    """
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    buyers = purchases.where(F.col("last_purchase_date").isNotNull()).select(
        "user_id",
        F.datediff(F.lit(as_of), F.to_date("last_purchase_date")).cast("int").alias("recency_days"),
        F.col("purchase_count").alias("frequency"),
        F.col("total_spent").cast(MONEY_SUM_TYPE).alias("monetary"),
    )
    n = buyers.select(F.count(F.lit(1))).scalar()
    r = _worse_counts(buyers, "recency_days", True, "_wr")
    f = _worse_counts(buyers, "frequency", False, "_wf")
    m = _worse_counts(buyers, "monetary", False, "_wm")
    scored = buyers.join(r, "recency_days").join(f, "frequency").join(m, "monetary").select(
        "user_id",
        "recency_days",
        "frequency",
        "monetary",
        _score("_wr", n).alias("r_score"),
        _score("_wf", n).alias("f_score"),
        _score("_wm", n).alias("m_score"),
    )
    seg = None
    for name, cond in RFM_SEGMENTS:
        c = cond(F.col("r_score"), F.col("f_score"))
        seg = F.when(c, F.lit(name)) if seg is None else seg.when(c, F.lit(name))
    return scored.withColumn("segment", seg.otherwise(F.lit(RFM_DEFAULT_SEGMENT)))


def customer_value(rfm: DataFrame) -> DataFrame:
    """Per segment: buyers, exact revenue, share of all revenue and mean value per buyer."""
    per_segment = rfm.groupBy("segment").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("monetary").cast(MONEY_SUM_TYPE).alias("revenue")
    )
    # At most six segments, so this window is tiny.
    total = F.sum(to_cents("revenue")).over(Window.partitionBy())
    return per_segment.select(
        "segment",
        "buyers",
        "revenue",
        half_up_pct(to_cents("revenue"), total).alias("revenue_share_pct"),
        mean_half_up("revenue", "buyers", total_places=2).alias("avg_value"),
    ).orderBy(F.col("revenue").desc(), "segment")


def customer_profile(
    users: DataFrame, activity: DataFrame, fact: DataFrame, purchases: DataFrame, rfm: DataFrame
) -> DataFrame:
    """One wide row per user: dates, activity, sessions, positive purchases and RFM segment."""
    sessions = fact.where(F.col("session_id").isNotNull()).select("user_id", "session_id").distinct().groupBy(
        "user_id"
    ).agg(F.count(F.lit(1)).alias("sessions"))
    out = (
        users.select("user_id", "first_seen_date", "last_seen_date")
        .join(activity, "user_id", "left")
        .join(sessions, "user_id", "left")
        .join(purchases.select("user_id", F.col("purchase_count").alias("positive_purchases"), "avg_order_value"), "user_id", "left")
        .join(rfm.select("user_id", "segment"), "user_id", "left")
    )
    return out.select(
        "user_id",
        "first_seen_date",
        "last_seen_date",
        F.coalesce("event_count", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("products_viewed", F.lit(0)).cast("bigint").alias("products_viewed"),
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce("total_spent", F.lit(0).cast(MONEY_SUM_TYPE)).alias("total_spent"),
        F.coalesce("positive_purchases", F.lit(0)).cast("bigint").alias("positive_purchases"),
        "avg_order_value",
        "segment",
    )


CLUSTER_FEATURES = ["f_events", "f_purchases", "f_spend", "f_recency"]


def cluster_features(activity: DataFrame, fact: DataFrame, as_of=dt.date(2026, 5, 1)) -> DataFrame:
    """Standardized behaviour features per user with a timed event (mean 0, population sd 1)."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    last = fact.where(F.col("timestamp").isNotNull()).groupBy("user_id").agg(F.max("timestamp").alias("_last"))
    raw = activity.join(last, "user_id").select(
        "user_id",
        F.log1p(F.col("event_count").cast("double")).alias("f_events"),
        F.log1p(F.col("purchases").cast("double")).alias("f_purchases"),
        F.log1p(F.greatest(F.col("total_spent").cast("double"), F.lit(0.0))).alias("f_spend"),
        F.datediff(F.lit(as_of), F.to_date("_last")).cast("double").alias("f_recency"),
    )
    raw = staged(raw, "cluster-features")  # read again for the scales, every round of clustering and the result
    # Means and deviations are scalar subqueries, which Spark merges into one aggregate.
    scaled = []
    for c in CLUSTER_FEATURES:
        mean = raw.select(F.avg(c)).scalar()
        sd = raw.select(F.stddev_pop(c)).scalar()
        scaled.append(F.when(sd > 0, (F.col(c) - mean) / sd).otherwise(F.lit(0.0)).alias(c))
    return raw.select("user_id", *scaled)


def customer_clusters(activity: DataFrame, fact: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 300) -> DataFrame:
    """k-means over standardized features, run to convergence; returns ``(user_id, cluster)``.

    Raises RuntimeError if the centres still move after ``max_iter`` rounds.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    feats = cluster_features(activity, fact)
    vec = VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, initMode="k-means||").fit(vec)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means has not converged after {max_iter} rounds")
    return model.transform(vec).select("user_id", F.col("prediction").cast("int").alias("cluster"))


CHURN_FEATURES = ["recency_days", "events", "active_days", "sessions", "purchases", "spend", "span_days"]


def churn_features(fact: DataFrame, cutoff=dt.date(2026, 4, 24), start=dt.date(2026, 3, 1)) -> DataFrame:
    """Per user active in [start, cutoff): behaviour before the cutoff and whether they churned."""
    if isinstance(cutoff, str):
        cutoff = dt.date.fromisoformat(cutoff)
    if isinstance(start, str):
        start = dt.date.fromisoformat(start)
    timed = fact.where(F.col("timestamp").isNotNull())
    cut = F.lit(dt.datetime.combine(cutoff, dt.time())).cast("timestamp_ntz")
    begin = F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")
    before = timed.where((F.col("timestamp") >= begin) & (F.col("timestamp") < cut))
    feats = before.groupBy("user_id").agg(
        F.datediff(F.lit(cutoff), F.to_date(F.max("timestamp"))).cast("double").alias("recency_days"),
        F.log1p(F.count(F.lit(1)).cast("double")).alias("events"),
        F.count_distinct(F.to_date("timestamp")).cast("double").alias("active_days"),
        F.log1p(F.count_distinct("session_id").cast("double")).alias("sessions"),
        F.log1p(F.count(F.when(F.col("event_type") == PURCHASE, F.lit(1))).cast("double")).alias("purchases"),
        F.log1p(F.greatest(F.coalesce(F.sum(F.when(F.col("event_type") == PURCHASE, F.col("amount"))).cast("double"), F.lit(0.0)), F.lit(0.0))).alias("spend"),
        F.datediff(F.to_date(F.max("timestamp")), F.to_date(F.min("timestamp"))).cast("double").alias("span_days"),
    )
    after = timed.where(F.col("timestamp") >= cut).select("user_id").distinct().withColumn("_back", F.lit(1))
    labelled = feats.join(after, "user_id", "left")
    return labelled.select(
        "user_id",
        (F.col("user_id").endswith("0") | F.col("user_id").endswith("5")).alias("in_holdout"),
        F.when(F.col("_back").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("churned"),
        *CHURN_FEATURES,
    )


def churn_model(fact: DataFrame, cutoff=dt.date(2026, 4, 24)) -> DataFrame:
    """Logistic-regression churn probabilities, fit on non-holdout users, for every population user."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    data = staged(churn_features(fact, cutoff), "churn-features")  # read again by every fit and by the scores
    vec = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="_raw").transform(data)
    train = vec.where(~F.col("in_holdout"))
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(train)
    model = LogisticRegression(labelCol="churned", featuresCol="features", maxIter=100, regParam=0.01).fit(
        scaler.transform(train)
    )
    # The fitted model keeps its training data's session, which cannot be sent to tasks once it has
    # observed a write. So its few weights are applied as plain column arithmetic.
    weights = [(w / s if s else 0.0, m) for w, s, m in zip(model.coefficients.toArray(), scaler.std.toArray(), scaler.mean.toArray())]
    margin = F.lit(float(model.intercept))
    for name, (weight, mean) in zip(CHURN_FEATURES, weights):
        margin += F.lit(float(weight)) * (F.col(name).cast("double") - F.lit(float(mean)))
    return data.select(
        "user_id",
        "in_holdout",
        F.col("churned").cast("int").alias("churned"),
        (1 / (1 + F.exp(-margin))).alias("churn_probability"),
    )


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``churn_probability`` against ``churned`` over holdout users.

    That is the share of pairs of a churned and a loyal user in which the churned one has the higher
    probability, equal ones counting half. NaN if the holdout lacks either kind.
    """
    by_chance = scored.where(F.col("in_holdout")).groupBy("churn_probability").agg(
        F.count_if(F.col("churned") == 1).alias("lost"), F.count_if(F.col("churned") == 0).alias("loyal")
    )
    ranked = running_total(number_rows(by_chance, [F.col("churn_probability").asc()], "_pos", keep_ranges=True), "loyal", "_upto")
    right = F.sum(F.col("lost") * (F.col("_upto") - F.col("loyal") / 2))
    right, lost, loyal = ranked.agg(right, F.sum("lost"), F.sum("loyal")).first()
    auc = right / (lost * loyal) if lost and loyal else float("nan")
    log.info("churn model holdout AUC %.4f", auc)
    return auc


# Reference SQL (DuckDB) over the delivery-log tables ---------------------------------------

_RFM_CTES = """, up AS (SELECT user_id, count(*) AS purchase_count, sum(amount) AS total_spent,
              CAST(sum(amount) AS DOUBLE) / count(*) AS avg_order_value, max(timestamp) AS last_ts
       FROM fact WHERE event_type = 'purchase' AND amount > 0 GROUP BY 1),
b AS (SELECT user_id, CAST(datediff('day', CAST(last_ts AS DATE), DATE '2026-05-01') AS INTEGER) AS recency_days,
             purchase_count AS frequency, CAST(total_spent AS DECIMAL(28, 2)) AS monetary
      FROM up WHERE last_ts IS NOT NULL),
w AS (SELECT *, rank() OVER (ORDER BY recency_days DESC) - 1 AS wr, rank() OVER (ORDER BY frequency) - 1 AS wf,
             rank() OVER (ORDER BY monetary) - 1 AS wm, count(*) OVER () AS n FROM b),
rfm AS (SELECT user_id, recency_days, frequency, monetary,
               CAST(1 + (5 * wr) // n AS INTEGER) AS r_score, CAST(1 + (5 * wf) // n AS INTEGER) AS f_score,
               CAST(1 + (5 * wm) // n AS INTEGER) AS m_score FROM w),
seg AS (SELECT *, CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'champion'
                       WHEN r_score <= 2 AND f_score >= 3 THEN 'at_risk'
                       WHEN f_score >= 4 THEN 'loyal'
                       WHEN r_score >= 4 THEN 'recent'
                       WHEN r_score <= 2 THEN 'dormant'
                       ELSE 'regular' END AS segment FROM rfm)"""

RFM_SEGMENTS_SQL = with_star(_RFM_CTES + "\nSELECT * FROM seg")

CUSTOMER_VALUE_SQL = with_star(
    _RFM_CTES
    + f""", v AS (SELECT segment, count(*) AS buyers, sum(monetary) AS revenue FROM seg GROUP BY 1)
SELECT segment, buyers, revenue,
       {pct_sql('CAST(revenue * 100 AS HUGEINT)', '(SELECT CAST(sum(revenue) * 100 AS HUGEINT) FROM v)')} AS revenue_share_pct,
       {money_mean_sql('revenue', 'buyers')} AS avg_value FROM v"""
)

CUSTOMER_PROFILE_SQL = with_star(
    _RFM_CTES
    + """, u AS (SELECT user_id, min(timestamp) AS first_seen_date, max(timestamp) AS last_seen_date FROM silver GROUP BY 1),
a AS (SELECT user_id, count(*) AS events, count(DISTINCT session_id) AS sessions, count(DISTINCT product_id) AS products_viewed,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
             coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS total_spent FROM fact GROUP BY 1)
SELECT u.user_id, u.first_seen_date, u.last_seen_date, coalesce(a.events, 0) AS events, coalesce(a.sessions, 0) AS sessions,
       coalesce(a.products_viewed, 0) AS products_viewed, coalesce(a.purchases, 0) AS purchases,
       coalesce(a.total_spent, 0) AS total_spent, coalesce(up.purchase_count, 0) AS positive_purchases,
       up.avg_order_value, seg.segment
FROM u LEFT JOIN a USING (user_id) LEFT JOIN up USING (user_id) LEFT JOIN seg USING (user_id)"""
)
