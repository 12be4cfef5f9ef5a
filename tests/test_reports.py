"""Every report with reference SQL, against DuckDB over the same sf0.01 delivery log."""

import datetime as dt

import pytest

from eventmart.operators import activity, baskets, customers, dashboards, feed_audit, journeys, quality, reports, star, visits, winback
from eventmart.plans import jobs
from tests.compare import assert_same_rows, duck

CASES = [
    ("dim_users", jobs.dim_users_job, star.DIM_USERS_SQL),
    ("dim_sessions", jobs.dim_sessions_job, star.DIM_SESSIONS_SQL),
    ("dim_products", jobs.dim_products_job, star.DIM_PRODUCTS_SQL),
    ("dim_event_types", jobs.dim_event_types_job, star.DIM_EVENT_TYPES_SQL),
    ("dim_time", jobs.dim_time_job, star.DIM_TIME_SQL),
    ("fact_events", jobs.fact_events_job, star.FACT_EVENTS_SQL),
    ("top_products", jobs.top_products_job, reports.TOP_PRODUCTS_SQL),
    ("conversion_funnel", jobs.conversion_funnel_job, reports.CONVERSION_FUNNEL_SQL),
    ("daily_active_users", jobs.daily_active_users_job, reports.DAILY_ACTIVE_USERS_SQL),
    ("user_activity", jobs.user_activity_job, reports.USER_ACTIVITY_SQL),
    ("user_segments", jobs.user_segments_job, reports.USER_SEGMENTS_SQL),
    ("user_purchases", jobs.user_purchases_job, reports.USER_PURCHASES_SQL),
    ("purchase_metrics", jobs.purchase_metrics_job, reports.PURCHASE_METRICS_SQL),
    ("purchaser_journeys", jobs.purchaser_journeys_job, reports.PURCHASER_JOURNEYS_SQL),
    ("day_type_behavior", jobs.day_type_behavior_job, reports.DAY_TYPE_BEHAVIOR_SQL),
    ("ordered_funnel", jobs.ordered_funnel_job, journeys.ORDERED_FUNNEL_SQL),
    ("session_funnel", jobs.session_funnel_job, journeys.SESSION_FUNNEL_SQL),
    ("event_transitions", jobs.event_transitions_job, journeys.EVENT_TRANSITIONS_SQL),
    ("purchase_paths", jobs.purchase_paths_job, journeys.PURCHASE_PATHS_SQL),
    ("cart_abandonment", jobs.cart_abandonment_job, journeys.CART_ABANDONMENT_SQL),
    ("time_to_first_purchase", jobs.time_to_first_purchase_job, journeys.TIME_TO_FIRST_PURCHASE_SQL),
    ("repeat_purchase_gaps", jobs.repeat_purchase_gaps_job, journeys.REPEAT_PURCHASE_GAPS_SQL),
    ("daily_kpis", jobs.daily_kpis_job, activity.DAILY_KPIS_SQL),
    ("rolling_active_users", jobs.rolling_active_users_job, activity.ROLLING_ACTIVE_USERS_SQL),
    ("new_vs_returning_users", jobs.new_vs_returning_users_job, activity.NEW_VS_RETURNING_USERS_SQL),
    ("cohort_retention", jobs.cohort_retention_job, activity.COHORT_RETENTION_SQL),
    ("hourly_traffic_profile", jobs.hourly_traffic_profile_job, activity.HOURLY_TRAFFIC_PROFILE_SQL),
    ("weekly_trend", jobs.weekly_trend_job, activity.WEEKLY_TREND_SQL),
    ("session_metrics_daily", jobs.session_metrics_daily_job, activity.SESSION_METRICS_DAILY_SQL),
    ("purchase_outcomes", jobs.purchase_outcomes_job, activity.PURCHASE_OUTCOMES_SQL),
    ("product_conversion_rates", jobs.product_conversion_rates_job, activity.PRODUCT_CONVERSION_RATES_SQL),
    ("top_revenue_products", jobs.top_revenue_products_job, activity.TOP_REVENUE_PRODUCTS_SQL),
    ("conversion_by_weekday", jobs.conversion_by_weekday_job, activity.CONVERSION_BY_WEEKDAY_SQL),
    ("rfm_segments", jobs.rfm_segments_job, customers.RFM_SEGMENTS_SQL),
    ("segment_history", jobs.segment_history_job, winback.SEGMENT_HISTORY_SQL),
    ("unrecovered_purchases", jobs.unrecovered_purchases_job, winback.UNRECOVERED_PURCHASES_SQL),
    ("customer_value", jobs.customer_value_job, customers.CUSTOMER_VALUE_SQL),
    ("customer_profile", jobs.customer_profile_job, customers.CUSTOMER_PROFILE_SQL),
    ("dq_record_counts", jobs.dq_record_counts_job, quality.DQ_RECORD_COUNTS_SQL),
    ("dq_column_profile", jobs.dq_column_profile_job, quality.DQ_COLUMN_PROFILE_SQL),
    ("dq_rule_violations", jobs.dq_rule_violations_job, quality.DQ_RULE_VIOLATIONS_SQL),
    ("dq_dimension_cardinality", jobs.dq_dimension_cardinality_job, quality.DQ_DIMENSION_CARDINALITY_SQL),
    ("dq_fact_integrity", jobs.dq_fact_integrity_job, quality.DQ_FACT_INTEGRITY_SQL),
    ("dq_foreign_keys", jobs.dq_foreign_keys_job, quality.DQ_FOREIGN_KEYS_SQL),
    ("dq_late_events", jobs.dq_late_events_job, quality.DQ_LATE_EVENTS_SQL),
    ("dq_thresholds", jobs.dq_thresholds_job, quality.DQ_THRESHOLDS_SQL),
    ("feed_file_audit", jobs.feed_file_audit_job, feed_audit.FEED_FILE_AUDIT_SQL),
    ("replayed_files", jobs.replayed_files_job, feed_audit.REPLAYED_FILES_SQL),
    ("duplicate_event_report", jobs.duplicate_event_report_job, feed_audit.DUPLICATE_EVENT_REPORT_SQL),
    ("batch_lateness", jobs.batch_lateness_job, feed_audit.BATCH_LATENESS_SQL),
    ("batch_quality_summary", jobs.batch_quality_summary_job, feed_audit.BATCH_QUALITY_SUMMARY_SQL),
    ("session_gap_sessions", jobs.session_gap_sessions_job, visits.GAP_SESSIONS_SQL),
    ("channel_kpi_cube", jobs.channel_kpi_cube_job, dashboards.CHANNEL_KPI_CUBE_SQL),
    ("revenue_restatements", jobs.revenue_restatements_job, dashboards.REVENUE_RESTATEMENTS_SQL),
    ("product_pairs_exact", jobs.product_pairs_exact_job, baskets.PRODUCT_PAIRS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference(spark, small_dir, name, job, sql):
    assert_same_rows(job(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_on_odd_rows(spark, odd_dir, name, job, sql):
    """The same over a copy of the log with NULLs, repeated rows and repeated keys."""
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)


def test_session_durations_may_add_up_to_more_than_a_long(spark):
    start, end = dt.datetime(1, 1, 1), dt.datetime(9999, 1, 1)
    times = "session_start_time timestamp_ntz, session_end_time timestamp_ntz"
    sessions = spark.createDataFrame([(f"s{i}", "u", start, end, 2) for i in range(40)], f"session_id string, user_id string, {times}, session_event_count long")
    fact = spark.createDataFrame([("s0", "u", "purchase")], "session_id string, user_id string, event_type string")
    (row,) = activity.session_metrics_daily(sessions, fact).collect()
    assert tuple(row) == (start.date(), 40, 2.0, (end - start).total_seconds(), 1, 2.5)
