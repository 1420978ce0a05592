"""Customer segments: lifetime tiers, periodic and monthly tiers, RFM scores and concentration.

Orders are always reduced to one row per user (or user and period) before meeting the users table,
so joins move one row per key on each side.
"""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.functions import amount_pct, exact_mean_money, round_money, tier
from plateflow.operators.ranking import global_positions
from plateflow.session import ensure_checkpoint_dir

# Lifetime tiers by distinct order count; below the last level a user is churned.
LIFETIME_TIERS = ((8, "Power"), (4, "Regular"), (1, "Casual"))
LIFETIME_DEFAULT = "Churned"

# Tiers of the periodic and monthly segment tables; every row there has at least one order.
PERIOD_TIERS = ((8, "power"), (4, "regular"))
PERIOD_DEFAULT = "casual"


def _date(value: dt.date | str | F.Column | None) -> F.Column:
    if value is None:
        return F.current_date()
    if isinstance(value, F.Column):
        return value
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def _order_totals(orders: DataFrame) -> DataFrame:
    """Per buyer: order count, exact mean and sum of order value, last order date."""
    return (orders.filter(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count("order_id").alias("total_orders"),
                 exact_mean_money("order_value").alias("avg_order_value"),
                 round_money(F.sum("order_value")).alias("total_revenue"),
                 F.max("order_date").alias("last_order_date")))


def user_segmentation(users: DataFrame, orders: DataFrame, as_of=None,
                      levels=LIFETIME_TIERS, default: str = LIFETIME_DEFAULT) -> DataFrame:
    """Lifetime orders, spend, recency and tier for every registered user, buyers or not.

    ``orders`` holds one row per order_id, so counting rows counts distinct orders. Non-buyers have
    0 orders, NULL money and dates, and the default tier. ``as_of`` defaults to today.
    """
    totals = _order_totals(orders)
    joined = users.select("user_id", "city", "device_type", "channel", "age_bucket").join(
        totals, "user_id", "left")
    count = F.coalesce(F.col("total_orders"), F.lit(0)).cast("long")
    return (joined.select(
        "user_id", "city", "device_type", "channel", "age_bucket", count.alias("total_orders"),
        "avg_order_value", "total_revenue", "last_order_date",
        F.datediff(_date(as_of), F.col("last_order_date")).cast("int").alias("days_since_last_order"),
        tier(count, levels, default).alias("user_segment")))


def revenue_by_segment(segmentation: DataFrame) -> DataFrame:
    """Users, revenue and the plain mean of per-user average order values, per segment."""
    return (segmentation.groupBy("user_segment")
            .agg(F.count("user_id").alias("total_users"),
                 round_money(F.sum("total_revenue")).alias("segment_revenue"),
                 exact_mean_money("avg_order_value").alias("avg_order_value"))
            .orderBy(F.desc_nulls_last("segment_revenue"), "user_segment"))


def churned_users(segmentation: DataFrame, days: int = 60) -> DataFrame:
    """Users who never ordered or whose last order is more than ``days`` before the as-of date."""
    churned = F.col("last_order_date").isNull() | (F.col("days_since_last_order") > days)
    return segmentation.agg(F.count_if(churned).alias("churned_users"))


def power_users(users: DataFrame, orders: DataFrame, min_orders: int = 8, k: int = 20) -> DataFrame:
    """The ``k`` top spenders among registered users with at least ``min_orders`` orders."""
    totals = (orders.filter(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.count("order_id").alias("total_orders"),
                   round_money(F.sum("order_value")).alias("total_spent"))
              .filter(F.col("total_orders") >= min_orders))
    return (totals.join(users.select("user_id", "city", "channel"), "user_id", "inner")
            .orderBy(F.desc_nulls_last("total_spent"), F.asc("user_id")).limit(k)
            .select("user_id", "city", "channel", "total_orders", "total_spent"))


def periodic_segments(orders: DataFrame, start="2024-01-01", periods: int = 6,
                      days: int = 30, exact_mean: bool = False) -> DataFrame:
    """Per buyer and fixed-length period: order count, mean value, last date and tier.

    Period k covers ``start + k*days`` to ``start + (k+1)*days - 1``; later orders are dropped.
    ``segment_month`` labels a period by the month it starts in, so two periods can share a label.
    The mean is a double, or with ``exact_mean`` an unrounded decimal with 12 places, which keeps
    a later rounding to cents exact.
    """
    begin = _date(start)
    index = F.floor(F.datediff("order_date", begin) / days).cast("int")
    mean = F.try_divide(F.sum("order_value"), F.count("order_value").cast("decimal(20,0)"))
    grouped = (orders.filter(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
               .withColumn("_period", index)
               .filter(F.col("_period").between(0, periods - 1))
               .groupBy("user_id", "_period")
               .agg(F.count("*").cast("int").alias("orders_30d"),
                    (mean if exact_mean else mean.cast("double")).alias("avg_order_value"),
                    F.max("order_date").alias("last_order_date")))
    period_start = F.date_add(begin, F.col("_period") * days)
    return (grouped.select(
        "user_id", period_start.alias("period_start"),
        F.trunc(period_start, "month").alias("segment_month"),
        tier("orders_30d", PERIOD_TIERS, PERIOD_DEFAULT).alias("segment"),
        "orders_30d", "avg_order_value", "last_order_date"))


def monthly_segments(orders: DataFrame) -> DataFrame:
    """Per buyer and calendar month of order: order count, mean value, last date and tier."""
    grouped = (orders.filter(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
               .groupBy("user_id", F.trunc("order_date", "month").alias("segment_month"))
               .agg(F.count("*").cast("int").alias("orders_30d"),
                    F.try_divide(F.sum("order_value").cast("double"),
                                 F.count("order_value")).alias("avg_order_value"),
                    F.max("order_date").alias("last_order_date")))
    return grouped.select("user_id", "segment_month",
                          tier("orders_30d", PERIOD_TIERS, PERIOD_DEFAULT).alias("segment"),
                          "orders_30d", "avg_order_value", "last_order_date")


def segment_transitions(orders: DataFrame) -> DataFrame:
    """Users moving from one monthly segment (or none) to the next month's, per month pair.

    Each monthly row is a "from" for its month and a "to" for the month before, so one aggregate
    per (user, from_month) pairs them without a self join. Months from the earliest to the latest
    present count, even if empty; 'none' to 'none' never appears. The two bounding months are
    read off the order dates first and applied as literal filters.
    """
    month = F.trunc("order_date", "month")
    first, last = orders.filter(F.col("user_id").isNotNull()).agg(F.min(month), F.max(month)).first()
    monthly = monthly_segments(orders)
    if first is None:
        return orders.sparkSession.createDataFrame(
            [], "from_month date, from_segment string, to_segment string, users long")
    sides = monthly.select(
        "user_id", F.explode(F.array(
            F.struct(F.col("segment_month").alias("from_month"), F.col("segment").alias("f"),
                     F.lit(None).cast("string").alias("t")),
            F.struct(F.add_months("segment_month", -1).alias("from_month"),
                     F.lit(None).cast("string").alias("f"), F.col("segment").alias("t")))).alias("x")
    ).select("user_id", "x.*")
    pairs = (sides.filter((F.col("from_month") >= F.lit(first)) & (F.col("from_month") < F.lit(last)))
             .groupBy("user_id", "from_month").agg(F.max("f").alias("f"), F.max("t").alias("t")))
    return (pairs.groupBy("from_month",
                          F.coalesce("f", F.lit("none")).alias("from_segment"),
                          F.coalesce("t", F.lit("none")).alias("to_segment"))
            .agg(F.count("user_id").alias("users"))
            .orderBy("from_month", "from_segment", "to_segment"))


def rfm_scores(users: DataFrame, orders: DataFrame, as_of=None) -> DataFrame:
    """Recency, frequency and spend scores 1..5 for every registered buyer, as equal fifths.

    For each measure buyers are sorted with the best last (ties by user_id); the buyer at position
    i of N scores ``ceil(5 i / N)``. A distributed sort finds the four buyers that end a fifth, and
    every buyer's score is then one more than the number of those that come before them.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    totals = (orders.filter(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.count("order_id").alias("frequency"),
                   F.coalesce(F.sum("order_value"), F.lit(0)).cast("decimal(18,2)").alias("monetary"),
                   F.max("order_date").alias("_last"))
              .join(users.select("user_id"), "user_id", "left_semi")
              .select("user_id", F.datediff(_date(as_of), "_last").cast("int").alias("recency_days"),
                      "frequency", "monetary")
              .checkpoint(eager=True))
    n = totals.count()
    ends = [n * fifth // 5 for fifth in range(1, 5)]

    def score(measure: Column) -> Column:
        """``measure`` is never NULL and grows from the worst buyer to the best."""
        place = totals.select(F.struct(measure.alias("m"), "user_id").alias("at"))
        last = {r.position: r["at"] for r in
                global_positions(place, ["at"]).filter(F.col("position").isin(ends)).collect()}
        result = F.lit(1)
        for end in ends:
            if end:
                m, user = last[end]
                beyond = (measure > F.lit(m)) | ((measure == F.lit(m)) & (F.col("user_id") > F.lit(user)))
            else:  # fewer than five buyers: nobody ends this fifth, so all come after it
                beyond = F.lit(True)
            result += beyond.cast("int")
        return result

    if n == 0:
        return totals.select("*", *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")])
    never = F.lit(2**31 - 1)  # a buyer without any order date comes last
    return totals.select("*", score(F.coalesce(-F.col("recency_days"), never)).alias("r_score"),
                         score(F.col("frequency")).alias("f_score"), score(F.col("monetary")).alias("m_score"))


def revenue_concentration(users: DataFrame, orders: DataFrame, top: float = 0.10) -> DataFrame:
    """Share of revenue from the top ``top`` of registered users by spend, ties included.

    With N users, c is the spend at rank ``ceil(top*N)`` (spend descending); top users have spend
    at least c and above 0. The rank-c spend is found with a distributed sort and then applied as
    a literal.
    """
    spend = (orders.filter(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.sum("order_value").alias("_s")))
    per_user = (users.select("user_id").join(spend, "user_id", "left")
                .select("user_id", F.coalesce("_s", F.lit(0)).cast("decimal(18,2)").alias("spend"))
                .checkpoint(eager=True))
    n = per_user.count()
    cut_rank = max(1, math.ceil(Fraction(str(top)) * n))
    cut = None
    if n:
        cut = (global_positions(per_user, [F.desc("spend"), F.asc("user_id")], "_pos")
               .filter(F.col("_pos") == cut_rank).select("spend").first()[0])
    is_top = (F.col("spend") >= F.lit(cut).cast("decimal(18,2)")) & (F.col("spend") > 0)
    totals = per_user.agg(
        F.count("*").alias("total_users"),
        F.count_if(is_top).alias("top_users"),
        F.coalesce(F.sum(F.when(is_top, F.col("spend"))), F.lit(0)).cast("decimal(18,2)").alias("top_revenue"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(18,2)").alias("total_revenue"))
    return totals.select("total_users", "top_users", "top_revenue", "total_revenue",
                         amount_pct("top_revenue", "total_revenue")
                         .alias("revenue_share_pct"))
