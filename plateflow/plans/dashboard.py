"""Rebuild every dataset behind the dashboard's pages in one run and write them out.

Each dataset is a small aggregate; all of them read the same typed tables, which are loaded into
an analytics database once per refresh so the raw exports are parsed and deduplicated only once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.operators import abandonment, activity, funnel, retention, revenue, segments
from plateflow.plans.loads import load_all, new_warehouse
from plateflow.session import fresh_dir


def dashboard_datasets(users: DataFrame, events: DataFrame, orders: DataFrame,
                       as_of: dt.date) -> dict[str, DataFrame]:
    """Every visual's and measure's table, by name."""
    seg = segments.user_segmentation(users, orders, as_of)
    weekly = retention.weekly_retention(events)
    return {
        "executive_summary": revenue.executive_summary(users, orders),
        "revenue_trend": revenue.revenue_trend(orders),
        "orders_by_city": revenue.orders_by_city(orders),
        "payment_method_share": revenue.payment_method_share(orders),
        "funnel": funnel.funnel(events),
        "funnel_losses": funnel.funnel_losses(funnel.funnel(events)),
        "conversion_by_channel": revenue.conversion_by_channel(users, orders),
        "user_abandonment_rate": abandonment.user_abandonment_rate(events),
        "retention_heatmap": retention.retention_heatmap(weekly),
        "order_cohorts": retention.order_cohorts(users, orders),
        "monthly_revenue": revenue.monthly_revenue(orders),
        "repeat_order_rate": revenue.repeat_order_rate(orders),
        "revenue_by_segment": segments.revenue_by_segment(seg),
        "users_by_city_channel": revenue.users_by_city_channel(users),
        "total_users": revenue.total_users(users),
        "conversion_rate": revenue.conversion_rate(users, orders),
        "daily_active_users_by_device": activity.daily_active_users_by_device(events),
        "revenue_concentration": segments.revenue_concentration(users, orders),
    }


def refresh_dashboard_datasets(users: DataFrame, events: DataFrame, orders: DataFrame,
                               target: str, as_of: dt.date) -> DataFrame:
    """Write each dataset as Parquet below ``target`` and report (dataset, row_count) read back.

    ``target`` must not exist yet: every refresh writes a new folder and nothing is overwritten.
    """
    spark = users.sparkSession
    written = []
    for name, df in dashboard_datasets(users, events, orders, as_of).items():
        path = f"{target}/{name}"
        df.coalesce(1).write.mode("errorifexists").parquet(path)
        written.append(spark.read.parquet(path).agg(F.count("*").alias("row_count"))
                       .select(F.lit(name).alias("dataset"), "row_count"))
    out = written[0]
    for part in written[1:]:
        out = out.unionByName(part)
    return out


def refresh_dashboard_datasets_job(spark: SparkSession, root: str,
                                   as_of: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    warehouse = load_all(new_warehouse(spark, "dashboard"), root)
    return refresh_dashboard_datasets(warehouse.table("users"), warehouse.table("events"),
                                      warehouse.table("orders"), fresh_dir(spark, "dashboard"), as_of)
