"""Every report job against its independent SQL statement, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from plateflow.plans import expected_sql as sql
from plateflow.plans import erasure, jobs
from tests.compare import assert_same_rows

CASES = {
    "funnel": (jobs.funnel_report, sql.FUNNEL_SQL),
    "funnel_losses": (jobs.funnel_losses_report, sql.FUNNEL_LOSSES_SQL),
    "top_drop_off_steps": (jobs.top_drop_off_steps_report, sql.TOP_DROP_OFF_STEPS_SQL),
    "active_users": (jobs.active_users_report, sql.ACTIVE_USERS_SQL),
    "dau_trend": (jobs.dau_trend_report, sql.DAU_TREND_SQL),
    "rolling_active_users": (jobs.rolling_active_users_report, sql.ROLLING_ACTIVE_USERS_SQL),
    "daily_active_users_by_device": (jobs.daily_active_users_by_device_report,
                                     sql.DAILY_ACTIVE_USERS_BY_DEVICE_SQL),
    "weekly_retention": (jobs.weekly_retention_report, sql.WEEKLY_RETENTION_SQL),
    "best_retention_cohort": (jobs.best_retention_cohort_report, sql.BEST_RETENTION_COHORT_SQL),
    "retention_by_cohort": (jobs.retention_by_cohort_report, sql.RETENTION_BY_COHORT_SQL),
    "retention_heatmap": (jobs.retention_heatmap_report, sql.RETENTION_HEATMAP_SQL),
    "retention_by_channel": (jobs.retention_by_channel_report, sql.RETENTION_BY_CHANNEL_SQL),
    "order_cohorts": (jobs.order_cohorts_report, sql.ORDER_COHORTS_SQL),
    "cohort_size_retention": (jobs.cohort_size_retention_report, sql.COHORT_SIZE_RETENTION_SQL),
    "session_stage_flags": (jobs.session_stage_flags_report, sql.SESSION_STAGE_FLAGS_SQL),
    "cart_abandonment": (jobs.cart_abandonment_report, sql.CART_ABANDONMENT_SQL),
    "abandonment_summary": (jobs.abandonment_summary_report, sql.ABANDONMENT_SUMMARY_SQL),
    "user_abandonment_rate": (jobs.user_abandonment_rate_report, sql.USER_ABANDONMENT_RATE_SQL),
    "user_segmentation": (jobs.user_segmentation_report, sql.USER_SEGMENTATION_SQL),
    "revenue_by_segment": (jobs.revenue_by_segment_report, sql.REVENUE_BY_SEGMENT_SQL),
    "churned_users": (jobs.churned_users_report, sql.CHURNED_USERS_SQL),
    "power_users": (jobs.power_users_report, sql.POWER_USERS_SQL),
    "top_cities": (jobs.top_cities_report, sql.TOP_CITIES_SQL),
    "orders_by_city": (jobs.orders_by_city_report, sql.ORDERS_BY_CITY_SQL),
    "payment_method_share": (jobs.payment_method_share_report, sql.PAYMENT_METHOD_SHARE_SQL),
    "new_vs_repeat": (jobs.new_vs_repeat_report, sql.NEW_VS_REPEAT_SQL),
    "monthly_revenue": (jobs.monthly_revenue_report, sql.MONTHLY_REVENUE_SQL),
    "revenue_trend": (jobs.revenue_trend_report, sql.REVENUE_TREND_SQL),
    "total_users": (jobs.total_users_report, sql.TOTAL_USERS_SQL),
    "conversion_rate": (jobs.conversion_rate_report, sql.CONVERSION_RATE_SQL),
    "conversion_by_channel": (jobs.conversion_by_channel_report, sql.CONVERSION_BY_CHANNEL_SQL),
    "conversion_by_device": (jobs.conversion_by_device_report, sql.CONVERSION_BY_DEVICE_SQL),
    "repeat_order_rate": (jobs.repeat_order_rate_report, sql.REPEAT_ORDER_RATE_SQL),
    "executive_summary": (jobs.executive_summary_report, sql.EXECUTIVE_SUMMARY_SQL),
    "users_by_city_channel": (jobs.users_by_city_channel_report, sql.USERS_BY_CITY_CHANNEL_SQL),
    "funnel_by_channel": (jobs.funnel_by_channel_report, sql.FUNNEL_BY_CHANNEL_SQL),
    "funnel_by_device": (jobs.funnel_by_device_report, sql.FUNNEL_BY_DEVICE_SQL),
    "funnel_by_city": (jobs.funnel_by_city_report, sql.FUNNEL_BY_CITY_SQL),
    "repeat_buyer_rate": (jobs.repeat_buyer_rate_report, sql.REPEAT_BUYER_RATE_SQL),
    "session_depth_distribution": (jobs.session_depth_report, sql.SESSION_DEPTH_DISTRIBUTION_SQL),
    "step_transition_times": (jobs.step_transition_times_report, sql.STEP_TRANSITION_TIMES_SQL),
    "cohort_revenue_ltv": (jobs.cohort_revenue_ltv_report, sql.COHORT_REVENUE_LTV_SQL),
    "time_to_first_order": (jobs.time_to_first_order_report, sql.TIME_TO_FIRST_ORDER_SQL),
    "restaurant_performance": (jobs.restaurant_performance_report, sql.RESTAURANT_PERFORMANCE_SQL),
    "build_sessions": (jobs.build_sessions_job, sql.BUILD_SESSIONS_SQL),
    "enrich_events": (jobs.enrich_events_job, sql.ENRICH_EVENTS_SQL),
    "carry_session_context": (jobs.carry_session_context_job, sql.CARRY_SESSION_CONTEXT_SQL),
    "orders_from_events": (jobs.orders_from_events_job, sql.ORDERS_FROM_EVENTS_SQL),
    "flag_first_orders": (jobs.flag_first_orders_job, sql.FLAG_FIRST_ORDERS_SQL),
    "periodic_segments": (jobs.periodic_segments_report, sql.PERIODIC_SEGMENTS_SQL),
    "monthly_segments": (jobs.monthly_segments_report, sql.MONTHLY_SEGMENTS_SQL),
    "segment_transitions": (jobs.segment_transitions_report, sql.SEGMENT_TRANSITIONS_SQL),
    "sessions_by_inactivity_gap": (jobs.sessions_by_inactivity_gap_job,
                                   sql.SESSIONS_BY_INACTIVITY_GAP_SQL),
    "order_event_reconciliation": (jobs.order_event_reconciliation_report,
                                   sql.ORDER_EVENT_RECONCILIATION_SQL),
    "orphan_rows_report": (jobs.orphan_rows_report, sql.ORPHAN_ROWS_REPORT_SQL),
    "session_length_by_device": (jobs.session_length_by_device_report, sql.SESSION_LENGTH_BY_DEVICE_SQL),
    "revenue_concentration": (jobs.revenue_concentration_report, sql.REVENUE_CONCENTRATION_SQL),
    "open_carts": (jobs.open_carts_report, sql.OPEN_CARTS_SQL),
    "growth_accounting": (jobs.growth_accounting_report, sql.GROWTH_ACCOUNTING_SQL),
    "session_paths": (jobs.session_paths_report, sql.SESSION_PATHS_SQL),
    "recommend_restaurants": (jobs.recommend_restaurants_report, sql.RECOMMEND_RESTAURANTS_SQL),
    "erase_test_accounts": (erasure.erase_test_accounts_job, sql.ERASE_USERS_SQL),
    "rfm_scores": (jobs.rfm_scores_report, sql.RFM_SCORES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_dir, name, folder):
    job, statement = CASES[name]
    root = f"{data_dir}/{folder}"
    assert_same_rows(job(spark, root), root, statement, rel=1e-9)
