"""Reports without an exact answer: sketches within their error, models by held-out quality."""

import math

import numpy as np
from pyspark.sql import functions as F

from eventmart.operators import customers
from eventmart.plans import jobs


def test_approx_daily_users_within_five_percent(spark, small_dir):
    approx = {r["date"]: (r["approx_users"], r["events"]) for r in jobs.approx_daily_users_job(spark, small_dir).collect()}
    fact = jobs.fact_rows_of(spark, small_dir).where(F.col("timestamp").isNotNull())
    exact = {
        r["date"]: (r["users"], r["events"])
        for r in fact.groupBy(F.to_date("timestamp").alias("date"))
        .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events"))
        .collect()
    }
    assert set(approx) == set(exact)
    for d, (users, events) in exact.items():
        est, n = approx[d]
        assert n == events
        assert abs(est - users) <= 0.05 * users, (d, est, users)


def test_approx_top_products_within_bounds(spark, small_dir):
    got = {r["product_id"]: r["approx_views"] for r in jobs.approx_top_products_job(spark, small_dir).collect()}
    views = jobs.fact_rows_of(spark, small_dir).where(F.col("event_type") == "product_view")
    true = {r["product_id"]: r["n"] for r in views.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    v = sum(true.values())
    tenth = sorted(true.values(), reverse=True)[9]
    assert len(got) == min(10, len(true))
    for p, est in got.items():
        assert abs(est - true[p]) <= 0.001 * v
        assert true[p] >= tenth - 0.002 * v
    for p, n in true.items():
        if n > tenth + 0.002 * v:
            assert p in got


def test_order_value_quantiles_within_rank_error(spark, small_dir):
    rows = jobs.order_value_quantiles_job(spark, small_dir).collect()
    amounts = sorted(
        float(r["amount"])
        for r in jobs.fact_rows_of(spark, small_dir)
        .where((F.col("event_type") == "purchase") & (F.col("amount") > 0))
        .select("amount")
        .collect()
    )
    n = len(amounts)
    assert [r["quantile"] for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        assert r["purchases"] == n
        value = r["amount_value"]
        lo = amounts.index(value) + 1
        hi = n - amounts[::-1].index(value)
        target = r["quantile"] * n
        # The ranks the value spans must come within 1% of N of the target rank.
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_churn_model_holdout_auc(spark, small_dir):
    scored = jobs.churn_model_job(spark, small_dir).cache()
    assert scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    population = (
        jobs.fact_rows_of(spark, small_dir)
        .where((F.col("timestamp") >= F.lit("2026-03-01").cast("timestamp_ntz")) & (F.col("timestamp") < F.lit("2026-04-24").cast("timestamp_ntz")))
        .select("user_id")
        .distinct()
        .count()
    )
    assert scored.count() == population
    assert customers.holdout_auc(scored) >= 0.80


def test_customer_clusters_converged(spark, small_dir):
    silver = jobs.silver_of(spark, small_dir)
    from eventmart.operators import reports, star

    fact = star.fact_rows(silver)
    feats = customers.cluster_features(reports.user_activity(star.dim_users(silver), fact), fact)
    labels = jobs.customer_clusters_job(spark, small_dir)
    data = feats.join(labels, "user_id").toPandas()
    timed_users = fact.where(F.col("timestamp").isNotNull()).select("user_id").distinct().count()
    assert len(data) == timed_users
    assert sorted(data["cluster"].unique()) == [0, 1, 2, 3]
    x = data[customers.CLUSTER_FEATURES].to_numpy()
    for c in customers.CLUSTER_FEATURES:
        assert math.isclose(data[c].mean(), 0.0, abs_tol=1e-6)
    centers = np.stack([x[data["cluster"] == k].mean(axis=0) for k in range(4)])
    d2 = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = d2[np.arange(len(x)), data["cluster"].to_numpy()]
    assert np.all(own <= d2.min(axis=1) + 1e-6)


def test_holdout_auc_counts_pairs_in_the_right_order(spark):
    rows = [(0.9, 1, True), (0.4, 1, True), (0.4, 0, True), (0.1, 0, True), (0.5, 0, True), (0.0, 1, False)]
    scored = spark.createDataFrame(rows, "churn_probability double, churned int, in_holdout boolean")
    assert customers.holdout_auc(scored) == 4.5 / 6
    assert math.isnan(customers.holdout_auc(scored.where("churned = 1")))
