"""The six metric views under fixed names, for ad-hoc SQL over the loaded tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.operators import abandonment, activity, funnel, retention, segments
from plateflow.plans.tables import loaded_events, loaded_orders, loaded_users

VIEW_NAMES = ("vw_funnel_analysis", "vw_dau_wau_mau", "vw_retention_analysis", "vw_cohort_analysis",
              "vw_user_segmentation", "vw_cart_abandonment")


def register_metric_views(spark: SparkSession, users: DataFrame, events: DataFrame,
                          orders: DataFrame, as_of: dt.date | None = None,
                          with_tables: bool = False) -> list[str]:
    """Register the funnel, active-user, retention, cohort, segmentation and abandonment views.

    Views are lazy: each query against one runs its plan over the tables given here. ``with_tables``
    also exposes the tables themselves as ``users``, ``events`` and ``orders``, replacing temporary
    views of those names.
    """
    if with_tables:
        users.createOrReplaceTempView("users")
        events.createOrReplaceTempView("events")
        orders.createOrReplaceTempView("orders")
    views = {
        "vw_funnel_analysis": funnel.funnel(events),
        "vw_dau_wau_mau": activity.active_users(events),
        "vw_retention_analysis": retention.weekly_retention(events),
        "vw_cohort_analysis": retention.order_cohorts(users, orders),
        "vw_user_segmentation": segments.user_segmentation(users, orders, as_of),
        "vw_cart_abandonment": abandonment.cart_abandonment(abandonment.session_stage_flags(events)),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def register_metric_views_job(spark: SparkSession, root: str,
                              as_of: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Register the views over a folder of raw exports and report each view's row count via SQL."""
    names = register_metric_views(spark, loaded_users(spark, root), loaded_events(spark, root),
                                  loaded_orders(spark, root), as_of)
    parts = [spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}")
             for name in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("view_name", F.col("row_count").cast("long").alias("row_count"))
