"""Report jobs: each reads a folder of raw exports and returns one metric as a DataFrame.

Every job has the signature ``(spark, root)``, where ``root`` holds ``app_users.parquet``,
``app_sessions.parquet``, ``app_events.parquet`` and ``food_orders.parquet``. The typed tables are
built inside the plan (see ``plans.tables``). Metrics that repeats cannot change (distinct counts,
minima, maxima, presence flags) read events or orders without the per-key deduplication shuffle.

Reporting parameters default to the export's own reporting date and periods below.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from plateflow.operators import (
    abandonment,
    activity,
    approx,
    derive,
    forecast,
    funnel,
    models,
    quality,
    retention,
    revenue,
    segments,
    suggestions,
    visits,
)
from plateflow.plans.tables import (
    loaded_events,
    loaded_orders,
    loaded_sessions,
    loaded_users,
    raw_users,
)

# The export's reporting date: activity runs to the end of June 2024.
REPORT_DATE = dt.date(2024, 6, 30)
# First day of the first 30-day segment period.
SEGMENT_START = dt.date(2024, 1, 1)
# Last day of history the churn model may read; it predicts the 60 days after.
CHURN_CUTOFF = dt.date(2024, 4, 30)
# Last day of orders the forecast may read.
FORECAST_CUTOFF = dt.date(2024, 5, 31)


# Funnels


def funnel_report(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel(loaded_events(spark, root, unique=False))


def funnel_losses_report(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_losses(funnel_report(spark, root))


def top_drop_off_steps_report(spark: SparkSession, root: str) -> DataFrame:
    return funnel.top_drop_off_steps(funnel_report(spark, root))


def funnel_by_channel_report(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_by_channel(loaded_events(spark, root, unique=False), loaded_users(spark, root, ['user_id', 'channel']))


def funnel_by_city_report(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_by_city(loaded_events(spark, root, unique=False), loaded_users(spark, root, ['user_id', 'city']))


def funnel_by_device_report(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_by_device(loaded_events(spark, root, unique=False))


def session_depth_report(spark: SparkSession, root: str) -> DataFrame:
    return funnel.session_depth_distribution(loaded_events(spark, root, unique=False))


def step_transition_times_report(spark: SparkSession, root: str) -> DataFrame:
    return funnel.step_transition_times(
        loaded_events(spark, root, columns=["event_id", "session_id", "event_timestamp", "event_type"]))


# Activity


def active_users_report(spark: SparkSession, root: str) -> DataFrame:
    return activity.active_users(loaded_events(spark, root, unique=False))


def rolling_active_users_report(spark: SparkSession, root: str) -> DataFrame:
    return activity.rolling_active_users(loaded_events(spark, root, unique=False))


def dau_trend_report(spark: SparkSession, root: str) -> DataFrame:
    return activity.dau_trend(active_users_report(spark, root))


def daily_active_users_by_device_report(spark: SparkSession, root: str) -> DataFrame:
    return activity.daily_active_users_by_device(loaded_events(spark, root, unique=False))


def session_length_by_device_report(spark: SparkSession, root: str) -> DataFrame:
    return visits.session_length_by_device(loaded_sessions(spark, root), loaded_users(spark, root, ['user_id', 'device_type']))


# Retention and cohorts


def weekly_retention_report(spark: SparkSession, root: str) -> DataFrame:
    return retention.weekly_retention(loaded_events(spark, root, unique=False))


def retention_by_cohort_report(spark: SparkSession, root: str) -> DataFrame:
    return retention.retention_by_cohort(weekly_retention_report(spark, root))


def best_retention_cohort_report(spark: SparkSession, root: str) -> DataFrame:
    return retention.best_retention_cohort(weekly_retention_report(spark, root))


def retention_heatmap_report(spark: SparkSession, root: str) -> DataFrame:
    return retention.retention_heatmap(weekly_retention_report(spark, root))


def retention_by_channel_report(spark: SparkSession, root: str) -> DataFrame:
    return retention.retention_by_channel(loaded_events(spark, root, unique=False),
                                          loaded_users(spark, root, ['user_id', 'channel']))


def order_cohorts_report(spark: SparkSession, root: str) -> DataFrame:
    return retention.order_cohorts(loaded_users(spark, root, ['user_id', 'signup_date']), loaded_orders(spark, root, unique=False))


def cohort_size_retention_report(spark: SparkSession, root: str) -> DataFrame:
    return retention.cohort_size_retention(loaded_users(spark, root, ['user_id', 'signup_date']),
                                           loaded_orders(spark, root, unique=False))


def cohort_revenue_ltv_report(spark: SparkSession, root: str) -> DataFrame:
    return retention.cohort_revenue_ltv(loaded_users(spark, root, ['user_id', 'signup_date']),
                                        loaded_orders(spark, root, columns=['order_id', 'user_id', 'order_date', 'order_value']))


def time_to_first_order_report(spark: SparkSession, root: str) -> DataFrame:
    return retention.time_to_first_order(loaded_users(spark, root, ['user_id', 'signup_date', 'channel']),
                                         loaded_orders(spark, root, unique=False))


# Abandonment


def session_stage_flags_report(spark: SparkSession, root: str) -> DataFrame:
    return abandonment.session_stage_flags(loaded_events(spark, root, unique=False))


def cart_abandonment_report(spark: SparkSession, root: str) -> DataFrame:
    return abandonment.cart_abandonment(session_stage_flags_report(spark, root))


def abandonment_summary_report(spark: SparkSession, root: str) -> DataFrame:
    return abandonment.abandonment_summary(cart_abandonment_report(spark, root))


def user_abandonment_rate_report(spark: SparkSession, root: str) -> DataFrame:
    return abandonment.user_abandonment_rate(loaded_events(spark, root, unique=False))


# Segments


def user_segmentation_report(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return segments.user_segmentation(loaded_users(spark, root),
                                      loaded_orders(spark, root, columns=['order_id', 'user_id', 'order_date', 'order_value']), as_of)


def revenue_by_segment_report(spark: SparkSession, root: str) -> DataFrame:
    return segments.revenue_by_segment(user_segmentation_report(spark, root))


def churned_users_report(spark: SparkSession, root: str) -> DataFrame:
    return segments.churned_users(user_segmentation_report(spark, root))


def power_users_report(spark: SparkSession, root: str) -> DataFrame:
    return segments.power_users(loaded_users(spark, root, ['user_id', 'city', 'channel']),
                                loaded_orders(spark, root, columns=['order_id', 'user_id', 'order_value']))


def periodic_segments_report(spark: SparkSession, root: str) -> DataFrame:
    return segments.periodic_segments(loaded_orders(spark, root, columns=['order_id', 'user_id', 'order_date', 'order_value']), SEGMENT_START)


def monthly_segments_report(spark: SparkSession, root: str) -> DataFrame:
    return segments.monthly_segments(loaded_orders(spark, root, columns=['order_id', 'user_id', 'order_date', 'order_value']))


def segment_transitions_report(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_transitions(loaded_orders(spark, root, columns=['order_id', 'user_id', 'order_date', 'order_value']))


def rfm_scores_report(spark: SparkSession, root: str) -> DataFrame:
    return segments.rfm_scores(loaded_users(spark, root, ['user_id']),
                               loaded_orders(spark, root, columns=['order_id', 'user_id', 'order_date', 'order_value']), REPORT_DATE)


def revenue_concentration_report(spark: SparkSession, root: str) -> DataFrame:
    return segments.revenue_concentration(loaded_users(spark, root, ['user_id']),
                                          loaded_orders(spark, root, columns=['order_id', 'user_id', 'order_value']))


# Orders and revenue


def top_cities_report(spark: SparkSession, root: str) -> DataFrame:
    return revenue.top_cities(loaded_orders(spark, root, columns=['order_id', 'city', 'order_value']))


def orders_by_city_report(spark: SparkSession, root: str) -> DataFrame:
    return revenue.orders_by_city(loaded_orders(spark, root, columns=['order_id', 'city', 'order_value']))


def payment_method_share_report(spark: SparkSession, root: str) -> DataFrame:
    return revenue.payment_method_share(loaded_orders(spark, root, columns=['order_id', 'payment_method']))


def new_vs_repeat_report(spark: SparkSession, root: str) -> DataFrame:
    return revenue.new_vs_repeat(loaded_orders(spark, root, columns=['order_id', 'is_first_order', 'order_value']))


def monthly_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    return revenue.monthly_revenue(loaded_orders(spark, root, columns=['order_id', 'order_date', 'order_value']))


def revenue_trend_report(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_trend(loaded_orders(spark, root, columns=['order_id', 'order_date', 'order_value']))


def total_users_report(spark: SparkSession, root: str) -> DataFrame:
    return revenue.total_users(raw_users(spark, root))


def conversion_rate_report(spark: SparkSession, root: str) -> DataFrame:
    return revenue.conversion_rate(loaded_users(spark, root, ['user_id']), loaded_orders(spark, root, unique=False))


def conversion_by_channel_report(spark: SparkSession, root: str) -> DataFrame:
    return revenue.conversion_by_channel(loaded_users(spark, root, ['user_id', 'channel']),
                                         loaded_orders(spark, root, unique=False))


def conversion_by_device_report(spark: SparkSession, root: str) -> DataFrame:
    return revenue.conversion_by_device(loaded_events(spark, root, unique=False),
                                        loaded_orders(spark, root, unique=False))


def repeat_order_rate_report(spark: SparkSession, root: str) -> DataFrame:
    return revenue.repeat_order_rate(loaded_orders(spark, root, columns=['order_id', 'is_first_order']))


def repeat_buyer_rate_report(spark: SparkSession, root: str) -> DataFrame:
    return revenue.repeat_buyer_rate(loaded_orders(spark, root, columns=['order_id', 'user_id']))


def executive_summary_report(spark: SparkSession, root: str) -> DataFrame:
    return revenue.executive_summary(loaded_users(spark, root, ['user_id']), loaded_orders(spark, root))


def users_by_city_channel_report(spark: SparkSession, root: str) -> DataFrame:
    return revenue.users_by_city_channel(loaded_users(spark, root, ['user_id', 'city', 'channel']))


def restaurant_performance_report(spark: SparkSession, root: str) -> DataFrame:
    return revenue.restaurant_performance(loaded_events(spark, root, unique=False),
                                          loaded_orders(spark, root))


# Derived tables


def build_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return derive.build_sessions(loaded_events(spark, root, unique=False))


def enrich_events_job(spark: SparkSession, root: str) -> DataFrame:
    events = loaded_events(spark, root, columns=["event_id", "session_id", "user_id", "event_type",
                                                 "event_timestamp"])
    enriched = derive.enrich_events(events, loaded_users(spark, root, ['user_id', 'city', 'device_type']))
    return enriched.select("event_id", "session_id", "user_id", "event_type", "event_timestamp",
                           "city", "device_type")


def carry_session_context_job(spark: SparkSession, root: str) -> DataFrame:
    return derive.carry_session_context(loaded_events(
        spark, root, columns=["event_id", "session_id", "event_timestamp", "restaurant_id", "cart_value"]))


def orders_from_events_job(spark: SparkSession, root: str) -> DataFrame:
    return derive.orders_from_events(loaded_events(spark, root, unique=False))


def flag_first_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return derive.flag_first_orders(loaded_orders(spark, root, columns=['order_id', 'user_id', 'order_timestamp']))


def sessions_by_inactivity_gap_job(spark: SparkSession, root: str) -> DataFrame:
    return derive.sessions_by_inactivity_gap(
        loaded_events(spark, root, columns=["event_id", "user_id", "event_timestamp"]))


# Data quality


def order_event_reconciliation_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_event_reconciliation(loaded_events(spark, root, unique=False),
                                              loaded_orders(spark, root))


def orphan_rows_report(spark: SparkSession, root: str) -> DataFrame:
    events = loaded_events(spark, root, columns=["event_id", "user_id", "session_id"])
    return quality.orphan_rows_report(loaded_users(spark, root), loaded_sessions(spark, root),
                                      events, loaded_orders(spark, root))


# Approximate metrics


def approx_daily_active_users_report(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_active_users(loaded_events(spark, root, unique=False))


def approx_rolling_active_users_report(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_rolling_active_users(loaded_events(spark, root, unique=False))


def approx_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_funnel(loaded_events(spark, root, unique=False))


def approx_order_value_quantiles_report(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_order_value_quantiles(loaded_orders(spark, root, columns=['order_id', 'order_value']))


def approx_top_restaurants_report(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_restaurants(
        loaded_events(spark, root, columns=["event_id", "event_type", "restaurant_id"]))


# Channels and restaurants


def weekly_active_users_by_channel_report(spark: SparkSession, root: str) -> DataFrame:
    return activity.weekly_active_users_by_channel(
        loaded_events(spark, root, unique=False), loaded_users(spark, root, ["user_id", "channel"]))


def abandonment_by_restaurant_report(spark: SparkSession, root: str) -> DataFrame:
    return abandonment.abandonment_by_restaurant(loaded_events(spark, root, unique=False))


# Models


def churn_propensity_report(spark: SparkSession, root: str) -> DataFrame:
    return models.churn_propensity(loaded_users(spark, root, ['user_id', 'signup_date']), loaded_events(spark, root, columns=["event_id", "user_id", "event_type", "event_timestamp"]),
                                   loaded_orders(spark, root), CHURN_CUTOFF)


def rfm_clusters_report(spark: SparkSession, root: str) -> DataFrame:
    return models.rfm_clusters(loaded_users(spark, root, ['user_id']), loaded_orders(spark, root), REPORT_DATE)


# Reports on users' journeys


def open_carts_report(spark: SparkSession, root: str) -> DataFrame:
    return abandonment.open_carts(loaded_events(spark, root, unique=False))


def growth_accounting_report(spark: SparkSession, root: str) -> DataFrame:
    return activity.growth_accounting(loaded_events(spark, root, unique=False))


def session_paths_report(spark: SparkSession, root: str) -> DataFrame:
    return funnel.session_paths(loaded_events(spark, root, columns=["event_id", "session_id", "event_timestamp", "event_type"]))


# Planning and suggestions


def forecast_city_orders_report(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_city_orders(loaded_orders(spark, root, columns=["order_id", "city", "order_date"]), FORECAST_CUTOFF)


def recommend_restaurants_report(spark: SparkSession, root: str) -> DataFrame:
    return suggestions.recommend_restaurants(loaded_orders(spark, root, unique=False, columns=["user_id", "restaurant_id"]))
