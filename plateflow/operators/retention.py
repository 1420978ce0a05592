"""Retention: weekly activity after first use, signup cohorts of buyers, and lifetime value.

Per-user work runs on distinct user-days or user-months, never on raw events, so a user with a huge
event count still contributes one row per active date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions import month_label, pct, round_money
from plateflow.operators.activity import user_days


def _active_weeks(events: DataFrame, max_week: int) -> DataFrame:
    """Distinct (user_id, first_seen, week_number) for weeks 0..max_week after first activity."""
    first = F.min("activity_date").over(Window.partitionBy("user_id"))
    return (user_days(events).withColumn("first_seen", first)
            .withColumn("week_number",
                        F.floor(F.datediff("activity_date", "first_seen") / 7).cast("int"))
            .filter(F.col("week_number").between(0, max_week))
            .select("user_id", "first_seen", "week_number").distinct())


def _rates(counts: DataFrame, cohort: str) -> DataFrame:
    base = F.first("active_users").over(Window.partitionBy(cohort).orderBy("week_number"))
    return counts.withColumn("retention_rate_pct", pct("active_users", base))


def weekly_retention(events: DataFrame, max_week: int = 4) -> DataFrame:
    """Distinct users active in weeks 0..max_week after their first event, per first-event month.

    A week is a whole 7-day span from the user's own first active date. The rate is against the
    cohort's week-0 users; young cohorts are not adjusted and empty weeks have no row.
    """
    weeks = _active_weeks(events, max_week).withColumn("cohort_month", month_label("first_seen"))
    counts = (weeks.groupBy("cohort_month", "week_number")
              .agg(F.count("user_id").alias("active_users")))
    return (_rates(counts, "cohort_month").orderBy("cohort_month", "week_number")
            .select("cohort_month", "week_number", "active_users", "retention_rate_pct"))


def retention_by_channel(events: DataFrame, users: DataFrame, max_week: int = 4) -> DataFrame:
    """Weekly retention after first use, per acquisition channel; unknown users are dropped."""
    weeks = _active_weeks(events, max_week).join(users.select("user_id", "channel"), "user_id")
    counts = weeks.groupBy("channel", "week_number").agg(F.count("user_id").alias("active_users"))
    return (_rates(counts, "channel").orderBy(F.asc_nulls_first("channel"), "week_number")
            .select("channel", "week_number", "active_users", "retention_rate_pct"))


def retention_by_cohort(retention_rows: DataFrame) -> DataFrame:
    """Retention curves: each cohort's rate per week, in cohort and week order."""
    return (retention_rows.select("cohort_month", "week_number", "retention_rate_pct")
            .orderBy("cohort_month", "week_number"))


def best_retention_cohort(retention_rows: DataFrame, week: int = 4) -> DataFrame:
    """The cohort with the highest rate in ``week``; ties go to the earliest cohort."""
    return (retention_rows.filter(F.col("week_number") == week)
            .orderBy(F.desc("retention_rate_pct"), F.asc("cohort_month")).limit(1)
            .select("cohort_month", "retention_rate_pct"))


def retention_heatmap(retention_rows: DataFrame, max_week: int = 4) -> DataFrame:
    """One row per cohort and one ``week_<n>`` column per week; NULL where a week has no row."""
    weeks = list(range(max_week + 1))
    wide = (retention_rows.groupBy("cohort_month").pivot("week_number", weeks)
            .agg(F.first("retention_rate_pct")))
    return (wide.select("cohort_month", *[F.col(str(w)).cast("double").alias(f"week_{w}")
                                          for w in weeks])
            .orderBy("cohort_month"))


def _buyer_months(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (user_id, cohort_month, order_month) of registered buyers."""
    months = (orders.filter(F.col("user_id").isNotNull())
              .select("user_id", month_label("order_date").alias("order_month")).distinct())
    cohorts = users.select("user_id", month_label("signup_date").alias("cohort_month"))
    return months.join(cohorts, "user_id", "inner")


def order_cohorts(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct buyers per signup month and order month, against the cohort's first order month.

    The baseline is the cohort's buyers in its earliest order month, not its size, so the rate may
    exceed 100; ``cohort_size_retention`` measures against all signups instead. Users without a
    signup date form one NULL cohort.
    """
    counts = (_buyer_months(users, orders).groupBy("cohort_month", "order_month")
              .agg(F.count("user_id").alias("active_users")))
    base = F.first("active_users").over(Window.partitionBy("cohort_month").orderBy("order_month"))
    return (counts.withColumn("retention_pct", pct("active_users", base))
            .orderBy(F.asc_nulls_first("cohort_month"), "order_month")
            .select("cohort_month", "order_month", "active_users", "retention_pct"))


def cohort_size_retention(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct buyers per signup month and order month, as a share of the month's signups."""
    counts = (_buyer_months(users, orders).groupBy("cohort_month", "order_month")
              .agg(F.count("user_id").alias("active_users")))
    sizes = (users.groupBy(month_label("signup_date").alias("size_month"))
             .agg(F.count("user_id").alias("cohort_users")))
    joined = counts.join(sizes, counts["cohort_month"].eqNullSafe(sizes["size_month"]), "inner")
    return (joined.withColumn("retention_pct", pct("active_users", "cohort_users"))
            .orderBy(F.asc_nulls_first("cohort_month"), "order_month")
            .select("cohort_month", "order_month", "active_users", "cohort_users",
                    "retention_pct"))


def cohort_revenue_ltv(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Cumulative revenue per registered user by months since the signup month, per cohort.

    Orders are summed per user and month before the join with users. Every month index from 0 to
    the cohort's last month with an order gets a row, with 0 revenue where nobody ordered.
    """
    signed = (users.filter(F.col("signup_date").isNotNull())
              .select("user_id", F.trunc("signup_date", "month").alias("cohort_start")))
    spend = (orders.filter(F.col("user_id").isNotNull())
             .groupBy("user_id", F.trunc("order_date", "month").alias("order_start"))
             .agg(F.sum("order_value").alias("revenue")))
    indexed = (spend.join(signed, "user_id", "inner")
               .withColumn("month_index",
                           F.months_between("order_start", "cohort_start").cast("int"))
               .filter(F.col("month_index") >= 0)
               .groupBy("cohort_start", "month_index").agg(F.sum("revenue").alias("revenue")))
    sizes = signed.groupBy("cohort_start").agg(F.count("user_id").alias("cohort_users"))
    spans = (indexed.groupBy("cohort_start").agg(F.max("month_index").alias("_last"))
             .select("cohort_start",
                     F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("month_index")))
    running = (Window.partitionBy("cohort_start").orderBy("month_index")
               .rowsBetween(Window.unboundedPreceding, 0))
    grid = (spans.join(indexed, ["cohort_start", "month_index"], "left")
            .join(sizes, "cohort_start", "inner")
            .withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(18,2)"))
            .withColumn("cumulative_revenue", F.sum("revenue").over(running).cast("decimal(18,2)")))
    return (grid.select(
        F.date_format("cohort_start", "yyyy-MM").alias("cohort_month"), "month_index",
        "cohort_users", "revenue", "cumulative_revenue",
        round_money(F.col("cumulative_revenue") / F.col("cohort_users").cast("decimal(20,0)"))
        .alias("ltv_per_user"))
        .orderBy("cohort_month", "month_index"))


def time_to_first_order(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Days from signup to first order per acquisition channel, over users who ordered."""
    first = (orders.filter(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.min("order_date").alias("first_order")))
    days = (users.filter(F.col("signup_date").isNotNull())
            .join(first, "user_id", "inner")
            .select("channel", F.datediff("first_order", "signup_date").alias("days")))
    return (days.groupBy("channel")
            .agg(F.count("*").alias("buyers"), F.avg("days").alias("avg_days"),
                 F.min("days").cast("int").alias("min_days"),
                 F.max("days").cast("int").alias("max_days"),
                 F.count_if(F.col("days").between(0, 7)).alias("within_7_days"))
            .orderBy(F.asc_nulls_first("channel")))
