"""Headline figures per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.functions import round_money
from plateflow.operators.activity import user_days
from plateflow.schemas import DAILY_METRICS


def daily_metrics(users: DataFrame, sessions: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """New users, sessions, active users, orders and revenue of every date on which anything happened.

    Each table is reduced to one row per date before the figures meet. Rows without a date count nowhere, and
    revenue is NULL where no order has a value.
    """
    parts = [
        users.groupBy(F.col("signup_date").alias("metric_date")).agg(F.count("*").alias("new_users")),
        sessions.groupBy(F.col("session_date").alias("metric_date")).agg(F.count("*").alias("sessions")),
        user_days(events).groupBy(F.col("activity_date").alias("metric_date")).agg(F.count("*").alias("active_users")),
        orders.groupBy(F.col("order_date").alias("metric_date")).agg(F.count("*").alias("orders"), F.sum("order_value").alias("revenue")),
    ]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part, allowMissingColumns=True)
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("new_users", "sessions", "active_users", "orders")]
    return (merged.filter("metric_date IS NOT NULL").groupBy("metric_date").agg(*counts, round_money(F.sum("revenue")).alias("revenue"))
            .select(*DAILY_METRICS.names))
