"""One job per report, each taking a session and the folder that holds the delivery-log tables.

Every job rebuilds its inputs from ``feed_lines`` and ``feed_files`` lazily (landing, cleaning
and, where ids matter, numbering) and returns the report as a DataFrame; nothing is
collected. Reports that never look at ``event_id`` read the fact without numbering it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators import (
    activity,
    approx,
    baskets,
    customers,
    dashboards,
    feed_audit,
    identity,
    journeys,
    quality,
    recommendations,
    reports,
    star,
    visits,
    winback,
)
from eventmart.operators import clean as clean_rules
from eventmart.operators.clean import clean
from eventmart.plans import layers as layer_jobs
from eventmart.plans import erasure, gates, gold_batches, storage
from eventmart.sources import landing as bronze_layer
from eventmart.sources.app_events import bronze_from_app_events
from eventmart.sources.feed import bronze_from_feed, read_feed_files, read_feed_lines, read_table


def bronze_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows as landing every logged delivery once would produce them."""
    return bronze_from_feed(read_feed_lines(spark, tables_dir), read_feed_files(spark, tables_dir))


def silver_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean(bronze_of(spark, tables_dir))


def fact_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numbered events fact."""
    return star.fact_events(silver_of(spark, tables_dir))


def fact_rows_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact's rows without ids, for reports that do not use them."""
    return star.fact_rows(silver_of(spark, tables_dir))


# Cleaning rules, one at a time ---------------------------------------------------------


def clean_required_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows that have a user and an event type."""
    return clean_rules.clean_required_fields(bronze_of(spark, tables_dir))


def clean_product_rule_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows except product views, carts and purchases without a product."""
    return clean_rules.clean_product_rule(bronze_of(spark, tables_dir))


def clean_amount_rule_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows except purchases without an amount."""
    return clean_rules.clean_amount_rule(bronze_of(spark, tables_dir))


# Star schema -------------------------------------------------------------------------


def dim_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_users(silver_of(spark, tables_dir))


def dim_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_sessions(silver_of(spark, tables_dir))


def dim_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_products(silver_of(spark, tables_dir))


def dim_event_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_event_types(silver_of(spark, tables_dir))


def dim_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_time(silver_of(spark, tables_dir))


def fact_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_of(spark, tables_dir)


def gold_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count per gold table, computed without writing the tables."""
    silver = silver_of(spark, tables_dir)
    # The fact has one row per silver row; counting it needs no ids.
    return star.gold_summary(_star_keys(silver))


# Business reports ----------------------------------------------------------------------


def top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products(fact_rows_of(spark, tables_dir))


def conversion_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.conversion_funnel(fact_rows_of(spark, tables_dir))


def daily_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_active_users(fact_rows_of(spark, tables_dir))


def user_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = silver_of(spark, tables_dir)
    return reports.user_activity(star.dim_users(silver), star.fact_rows(silver))


def user_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_segments(user_activity_job(spark, tables_dir))


def user_purchases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_purchases(fact_rows_of(spark, tables_dir))


def purchase_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.purchase_metrics(user_purchases_job(spark, tables_dir))


def purchaser_journeys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.purchaser_journeys(fact_of(spark, tables_dir))


def day_type_behavior_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.day_type_behavior(fact_rows_of(spark, tables_dir))


# Journeys --------------------------------------------------------------------------------


def ordered_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.ordered_funnel(fact_rows_of(spark, tables_dir))


def session_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.session_funnel(fact_rows_of(spark, tables_dir))


def purchase_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.purchase_paths(fact_rows_of(spark, tables_dir))


def event_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.event_transitions(fact_rows_of(spark, tables_dir))


def cart_abandonment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.cart_abandonment(fact_rows_of(spark, tables_dir))


def time_to_first_purchase_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.time_to_first_purchase(fact_rows_of(spark, tables_dir))


def repeat_purchase_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.repeat_purchase_gaps(fact_rows_of(spark, tables_dir))


# Activity and products ---------------------------------------------------------------------


def daily_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_kpis(fact_rows_of(spark, tables_dir))


def rolling_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.rolling_active_users(fact_rows_of(spark, tables_dir))


def new_vs_returning_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.new_vs_returning_users(fact_rows_of(spark, tables_dir))


def cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.cohort_retention(fact_rows_of(spark, tables_dir))


def hourly_traffic_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.hourly_traffic_profile(fact_rows_of(spark, tables_dir))


def weekly_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.weekly_trend(fact_rows_of(spark, tables_dir))


def session_metrics_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = silver_of(spark, tables_dir)
    return activity.session_metrics_daily(star.dim_sessions(silver), star.fact_rows(silver))


def purchase_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.purchase_outcomes(fact_rows_of(spark, tables_dir))


def product_conversion_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.product_conversion_rates(fact_rows_of(spark, tables_dir))


def top_revenue_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.top_revenue_products(fact_rows_of(spark, tables_dir))


def conversion_by_weekday_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.conversion_by_weekday(fact_rows_of(spark, tables_dir))


# Customers -------------------------------------------------------------------------------


def rfm_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.rfm_segments(user_purchases_job(spark, tables_dir))


def segment_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every move of a buyer between segments, reviewed weekly."""
    return winback.segment_history(fact_rows_of(spark, tables_dir))


def unrecovered_purchases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed purchases that the customer never completed, to win the order back."""
    return winback.unrecovered_purchases(fact_rows_of(spark, tables_dir))


def customer_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_value(rfm_segments_job(spark, tables_dir))


def customer_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = silver_of(spark, tables_dir)
    users = star.dim_users(silver)
    fact = star.fact_rows(silver)
    bought = reports.user_purchases(fact)
    return customers.customer_profile(
        users, reports.user_activity(users, fact), fact, bought, customers.rfm_segments(bought)
    )


def customer_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = silver_of(spark, tables_dir)
    fact = star.fact_rows(silver)
    return customers.customer_clusters(reports.user_activity(star.dim_users(silver), fact), fact)


def churn_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn probabilities for every population user; the model's holdout AUC is stored in the run's folder ``churn-model``."""
    scored = customers.churn_model(fact_rows_of(spark, tables_dir))
    quality_of_model = spark.createDataFrame([(customers.holdout_auc(scored),)], "holdout_auc double")
    quality_of_model.write.json(f"{storage.new_run_dir(spark, 'churn-model')}/quality")
    return scored


def product_recommendations_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2026, 4, 24)) -> DataFrame:
    """Ten new products for each customer; the lists' share of hits, and that of plain bestseller lists, is stored in the run's folder."""
    run = storage.new_run_dir(spark, "product-recommendations")
    fact_rows_of(spark, tables_dir).write.option("compression", "zstd").parquet(f"{run}/fact")
    fact = spark.read.parquet(f"{run}/fact")
    recommendations.recommend_products(fact, cutoff).write.parquet(f"{run}/lists")
    lists = spark.read.parquet(f"{run}/lists")
    shares = [recommendations.hit_share(x, fact, cutoff) for x in (lists, recommendations.bestseller_lists(fact, cutoff))]
    spark.createDataFrame([tuple(shares)], "hit_share double, bestseller_hit_share double").write.json(f"{run}/quality")
    return lists


# Approximate reports ----------------------------------------------------------------------


def approx_daily_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_users(fact_rows_of(spark, tables_dir))


def approx_top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_products(fact_rows_of(spark, tables_dir))


def order_value_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.order_value_quantiles(fact_rows_of(spark, tables_dir))


# Data quality -----------------------------------------------------------------------------


def dq_record_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = bronze_of(spark, tables_dir)
    silver = clean(bronze)
    return quality.dq_record_counts(read_feed_lines(spark, tables_dir), bronze, silver, star.fact_events(silver))


def dq_column_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_column_profile(bronze_of(spark, tables_dir))


def dq_rule_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_rule_violations(bronze_of(spark, tables_dir))


def _star_keys(silver: DataFrame) -> dict[str, DataFrame]:
    """The five dimensions and the fact's rows; key checks never need the fact's ids."""
    return star.dimensions(silver) | {"events": star.fact_rows(silver)}


def dq_dimension_cardinality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_dimension_cardinality(_star_keys(_written_layers(spark, tables_dir, "cardinality")[1]))


def dq_fact_integrity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_fact_integrity(fact_of(spark, tables_dir))


def dq_foreign_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_foreign_keys(_star_keys(_written_layers(spark, tables_dir, "foreign-keys")[1]))


def dq_late_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_late_events(silver_of(spark, tables_dir))


def _written_layers(spark: SparkSession, tables_dir: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Bronze and silver written once to a run folder and read back.

    Checks that measure many things from the same layers read these tables instead of
    re-parsing the log for every measurement, as they would over a published lake.
    """
    run = storage.new_run_dir(spark, name)
    _land_log(spark, tables_dir, f"{run}/bronze")
    silver = layer_jobs.silver_rebuild(spark, f"{run}/bronze", f"{run}/silver")
    return spark.read.parquet(f"{run}/bronze"), silver


def dq_thresholds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze, silver = _written_layers(spark, tables_dir, "quality")
    built = _star_keys(silver)
    metrics = quality.quality_metrics(
        bronze,
        silver,
        quality.dq_late_events(silver),
        quality.dq_foreign_keys(built),
        quality.short_files(read_feed_lines(spark, tables_dir), read_feed_files(spark, tables_dir)),
    )
    return quality.dq_thresholds(metrics, read_table(spark, tables_dir, "quality_limits"))


# Delivery audits ---------------------------------------------------------------------------


def feed_file_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_audit.feed_file_audit(read_feed_files(spark, tables_dir), read_feed_lines(spark, tables_dir))


def replayed_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_audit.replayed_files(read_feed_files(spark, tables_dir), read_feed_lines(spark, tables_dir))


def duplicate_event_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_audit.duplicate_event_report(read_feed_lines(spark, tables_dir))


def batch_lateness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_audit.batch_lateness(silver_of(spark, tables_dir))


def batch_quality_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = bronze_of(spark, tables_dir)
    return feed_audit.batch_quality_summary(
        read_feed_files(spark, tables_dir), bronze, quality.dq_late_events(clean(bronze))
    )


# Customers, channels and baskets ---------------------------------------------------------


def linked_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.linked_customers(silver_of(spark, tables_dir))


def session_gap_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.gap_sessions(fact_rows_of(spark, tables_dir))


def channel_kpi_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows carry the name of their file; here the sending system takes its place."""
    files = read_feed_files(spark, tables_dir).withColumn("file_name", F.col("source_system"))
    silver = clean(bronze_from_feed(read_feed_lines(spark, tables_dir), files))
    return dashboards.channel_kpi_cube(silver.withColumnRenamed("source_file", "channel"))


def revenue_restatements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.revenue_restatements(silver_of(spark, tables_dir))


def product_pairs_exact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.product_pairs(fact_rows_of(spark, tables_dir))


# Jobs that write layers ---------------------------------------------------------------------
# Each run writes below a new folder in the session's shared folder (see plans.storage).


def _batch_dates(spark: SparkSession, tables_dir: str) -> list:
    """The delivery log's batch dates, ascending (one value per nightly batch)."""
    files = read_feed_files(spark, tables_dir)
    return [r["batch_date"] for r in files.select("batch_date").distinct().orderBy("batch_date").collect()]


def _land_log(spark: SparkSession, tables_dir: str, bronze_path: str, dates: list | None = None) -> None:
    """Land the logged deliveries (optionally only some batches) into bronze, appending."""
    bronze = bronze_of(spark, tables_dir)
    if dates is not None:
        bronze = bronze.where(F.col("ingestion_date").isin(dates))
    bronze_layer.write_bronze(bronze, bronze_path, "append")


def silver_rebuild_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the whole log into bronze, then rebuild silver from all of it."""
    run = storage.new_run_dir(spark, "silver-rebuild")
    _land_log(spark, tables_dir, f"{run}/bronze")
    return layer_jobs.silver_rebuild(spark, f"{run}/bronze", f"{run}/silver")


def silver_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean each batch date into silver in order, then replay two dates together."""
    run = storage.new_run_dir(spark, "silver-incremental")
    _land_log(spark, tables_dir, f"{run}/bronze")
    for d in _batch_dates(spark, tables_dir):
        layer_jobs.silver_incremental(spark, f"{run}/bronze", f"{run}/silver", [d])
    return layer_jobs.silver_incremental(spark, f"{run}/bronze", f"{run}/silver", ["2026-03-20", "2026-04-10"])


def _published(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    _land_log(spark, tables_dir, f"{run}/bronze")
    layer_jobs.silver_rebuild(spark, f"{run}/bronze", f"{run}/silver")
    return layer_jobs.gold_publish(spark, f"{run}/silver", f"{run}/gold")


def gold_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land, clean and publish the six gold tables; returns each table's row count."""
    return _published(spark, tables_dir, storage.new_run_dir(spark, "gold-publish"))


def gold_sql_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish gold, then expose it to SQL as temporary views."""
    run = storage.new_run_dir(spark, "gold-views")
    _published(spark, tables_dir, run)
    return layer_jobs.gold_sql_views(spark, f"{run}/gold")


def end_to_end_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """With every earlier batch loaded, refresh the latest batch end to end."""
    run = storage.new_run_dir(spark, "refresh")
    dates = _batch_dates(spark, tables_dir)
    earlier, last = dates[:-1], dates[-1]
    _land_log(spark, tables_dir, f"{run}/bronze", earlier)
    layer_jobs.silver_rebuild(spark, f"{run}/bronze", f"{run}/silver")
    batch = bronze_of(spark, tables_dir).where(F.col("ingestion_date") == F.lit(last))
    return layer_jobs.refresh_batch(spark, batch, last, f"{run}/bronze", f"{run}/silver", f"{run}/gold")


def new_source_onboarding_job(spark: SparkSession, tables_dir: str, batch_date: dt.date = dt.date(2026, 5, 31)) -> DataFrame:
    """Load the shop feed, then take in the app events as one more batch; returns that batch's silver rows.

    Only the new batch is cleaned. The gold tables are published over both sources.
    """
    run = storage.new_run_dir(spark, "new-source")
    _land_log(spark, tables_dir, f"{run}/bronze")
    layer_jobs.silver_rebuild(spark, f"{run}/bronze", f"{run}/silver")
    batch = bronze_from_app_events(read_table(spark, tables_dir, "events"), batch_date)
    layer_jobs.refresh_batch(spark, batch, batch_date, f"{run}/bronze", f"{run}/silver", f"{run}/gold")
    silver = spark.read.parquet(f"{run}/silver").where(F.col("ingestion_date") == F.lit(batch_date))
    return silver.drop("ingestion_timestamp", "source_file")


def users_dim_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the batches into the users table in ascending groups of a week, then replay one."""
    run = storage.new_run_dir(spark, "users-upsert")
    _land_log(spark, tables_dir, f"{run}/bronze")
    layer_jobs.silver_rebuild(spark, f"{run}/bronze", f"{run}/silver")
    dates = _batch_dates(spark, tables_dir)
    for i in range(0, len(dates), 7):
        layer_jobs.users_dim_upsert(spark, f"{run}/silver", f"{run}/users", dates[i : i + 7])
    return layer_jobs.users_dim_upsert(spark, f"{run}/silver", f"{run}/users", ["2026-04-01"])


def gold_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every batch into the gold tables in turn, then repeat one; returns the events table."""
    run = storage.new_run_dir(spark, "gold-incremental")
    _land_log(spark, tables_dir, f"{run}/bronze")
    layer_jobs.silver_rebuild(spark, f"{run}/bronze", f"{run}/silver")
    for date in [*_batch_dates(spark, tables_dir), dt.date(2026, 4, 1)]:
        gold_batches.merge_batch(spark, f"{run}/silver", f"{run}/gold", date)
    return gold_batches.read_merged_gold(spark, f"{run}/gold")["events"]


def report_suite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish gold, then store the seven reports as tables; returns rows per report."""
    run = storage.new_run_dir(spark, "report-suite")
    _published(spark, tables_dir, run)
    return layer_jobs.report_suite(spark, f"{run}/gold", f"{run}/reports")


def bronze_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the log into a partitioned bronze table, then read every batch back as one table."""
    run = storage.new_run_dir(spark, "bronze-scan")
    _land_log(spark, tables_dir, f"{run}/bronze")
    return bronze_layer.read_bronze(spark, f"{run}/bronze")


def deduplicated_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the log, then store one row per real event and quarantine the rejected lines."""
    run = storage.new_run_dir(spark, "events-once")
    _land_log(spark, tables_dir, f"{run}/bronze")
    return gates.store_events_once(spark, f"{run}/bronze", f"{run}/events", f"{run}/quarantine")


def gated_batch_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every batch, then publish only those within the quality limits."""
    run = storage.new_run_dir(spark, "gated-publish")
    _land_log(spark, tables_dir, f"{run}/bronze")
    files = read_feed_files(spark, tables_dir)
    short = quality.short_files(read_feed_lines(spark, tables_dir), files)
    return gates.publish_good_batches(spark, f"{run}/bronze", files, short, read_table(spark, tables_dir, "quality_limits"), run)


def erase_inactive_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all layers, then erase everybody who was last active before 15 March."""
    run = storage.new_run_dir(spark, "erasure")
    _published(spark, tables_dir, run)
    return erasure.erase_inactive(spark, f"{run}/bronze", f"{run}/silver", f"{run}/gold", "2026-03-15")
