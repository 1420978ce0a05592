"""Approximate metrics with bounded memory per group: distinct users, quantiles, heavy hitters.

Distinct counts use mergeable HyperLogLog sketches, so trailing-week and month figures union seven
or thirty daily sketches instead of re-reading events. Heavy hitters come from a frequent-items sketch.
Everything is a native Spark aggregate or window; no Python runs in the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions import day_of, step_position
from plateflow.schemas import CART_STEP, FUNNEL_STEPS

# HyperLogLog size: 2^14 registers, a relative standard error of about 0.8%.
SKETCH_LG_K = 14


def _active(events: DataFrame) -> DataFrame:
    return (events.filter(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
            .select("user_id", day_of("event_timestamp").alias("activity_date")))


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per event date (HyperLogLog++); the set of dates is exact."""
    return (_active(events).groupBy("activity_date")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("dau_estimate"))
            .orderBy("activity_date"))


def approx_rolling_active_users(events: DataFrame, window_days: int = 7,
                                lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated daily, trailing-week and calendar-month distinct users per active date.

    One sketch per date is built from the events. Each daily sketch is then sent to every date whose
    week or month contains it, and one aggregate unions what each date received.
    """
    daily = (_active(events).groupBy(F.col("activity_date").alias("_day"))
             .agg(F.hll_sketch_agg("user_id", lg_k).alias("_sketch")))
    week_end = F.date_add("_day", window_days - 1)
    reached = F.sequence(F.trunc("_day", "month").cast("date"), F.greatest(F.last_day("_day"), week_end))
    sent = daily.select("_day", "_sketch", F.explode(reached).alias("activity_date"))
    same_day = F.col("_day") == F.col("activity_date")
    in_week = F.col("activity_date").between(F.col("_day"), week_end)
    in_month = F.trunc("_day", "month") == F.trunc("activity_date", "month")

    def users(where: F.Column) -> F.Column:
        return F.hll_sketch_estimate(F.hll_union_agg(F.when(where, F.col("_sketch")))).cast("double")

    return (sent.groupBy("activity_date")
            .agg(F.max(same_day).alias("_active"), users(same_day).alias("dau_estimate"),
                 users(in_week).alias("wau_estimate"), users(in_month).alias("mau_estimate"))
            .filter("_active").drop("_active").orderBy("activity_date"))


def approx_funnel(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS,
                  rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per step and unrounded conversion from the earliest present step."""
    reach = (events.filter(F.col("user_id").isNotNull() & F.col("event_type").isin(*steps))
             .groupBy("event_type")
             .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate")))
    ordered = Window.orderBy("_pos")
    return (reach.withColumn("_pos", step_position("event_type", steps))
            .withColumn("conversion_estimate_pct",
                        F.col("users_estimate") * 100 / F.first("users_estimate").over(ordered))
            .orderBy("_pos").select("event_type", "users_estimate", "conversion_estimate_pct"))


DEFAULT_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_order_value_quantiles(orders: DataFrame, quantiles: Sequence[float] = DEFAULT_QUANTILES,
                                 accuracy: int = 10_000) -> DataFrame:
    """Order values at the given quantiles; rank error about ``1/accuracy`` of the order count."""
    qs = [float(q) for q in quantiles]
    values = (orders.filter(F.col("order_value").isNotNull())
              .agg(F.percentile_approx("order_value", qs, accuracy).alias("_v")))
    return (values.select(F.posexplode("_v").alias("_i", "value"))
            .select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("quantile"),
                    F.col("value").cast("decimal(18,2)").alias("value"))
            .orderBy("quantile"))


def approx_top_restaurants(events: DataFrame, share: float = 0.01, error: float = 0.001,
                           step: str = CART_STEP) -> DataFrame:
    """Restaurants holding at least ``share`` of cart additions, with estimated counts.

    Each task keeps a frequent-items sketch of fixed size, and the sketches merge into one, so memory
    does not grow with the number of restaurants. A sketch that tracks n items overstates a count by
    less than 3.5 / n of all cart additions and never understates it; n is chosen to keep that below
    ``error``. Every restaurant at or above ``share`` is therefore found.
    """
    most = 2 * math.ceil(1 / share)
    tracked = max(most, math.ceil(3.5 / error))
    carts = events.filter((F.col("event_type") == step) & F.col("restaurant_id").isNotNull())
    found = carts.agg(F.expr(f"approx_top_k(restaurant_id, {most}, {tracked})").alias("_top"),
                      F.count("*").alias("_total"))
    return (found.select("_total", F.explode("_top").alias("_x"))
            .filter(F.col("_x.count") >= F.lit(share) * F.col("_total"))
            .select(F.col("_x.item").alias("restaurant_id"), F.col("_x.count").cast("double").alias("carts_estimate"))
            .orderBy(F.desc("carts_estimate"), "restaurant_id"))
