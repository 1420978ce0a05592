"""Cart abandonment, per session and per user.

Both forms reduce events with one aggregate of conditional maxima, which combines on the map side,
so a busy session or user never concentrates raw events in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.functions import exact_mean_money, pct
from plateflow.schemas import CART_STEP, CHECKOUT_STEP, COMPLETE_STEP, PAYMENT_STEP


def _reached(step: str) -> F.Column:
    return F.max(F.when(F.col("event_type") == step, 1).otherwise(0)).cast("int")


def session_stage_flags(events: DataFrame, cart: str = CART_STEP, checkout: str = CHECKOUT_STEP,
                        payment: str = PAYMENT_STEP, complete: str = COMPLETE_STEP) -> DataFrame:
    """One row per session: 0/1 flags for each checkout stage and its largest cart value.

    Event order does not matter; ``user_id`` is the session's largest non-NULL user id.
    """
    return (events.filter(F.col("session_id").isNotNull()).groupBy("session_id")
            .agg(F.max("user_id").alias("user_id"),
                 _reached(cart).alias("reached_cart"),
                 _reached(checkout).alias("reached_checkout"),
                 _reached(payment).alias("reached_payment"),
                 _reached(complete).alias("completed_order"),
                 F.max("cart_value").alias("cart_value")))


def cart_abandonment(flags: DataFrame) -> DataFrame:
    """One-row summary of ``session_stage_flags``.

    A session is abandoned when it carted and did not complete. ``completed_order`` also counts
    completions without a cart event. The rate is over carting sessions. On no sessions the count is
    0 and every other column NULL.
    """
    abandoned = (F.col("reached_cart") == 1) & (F.col("completed_order") == 0)
    summary = flags.agg(
        F.count("*").alias("total_sessions"),
        F.sum("reached_cart").cast("long").alias("added_to_cart"),
        F.sum("reached_checkout").cast("long").alias("reached_checkout"),
        F.sum("reached_payment").cast("long").alias("reached_payment"),
        F.sum("completed_order").cast("long").alias("completed_order"),
        F.sum(F.when(abandoned, 1).otherwise(0)).cast("long").alias("abandoned_sessions"),
        exact_mean_money(F.when(abandoned, F.col("cart_value"))).alias("avg_abandoned_cart_value"))
    return summary.select(
        "total_sessions", "added_to_cart", "reached_checkout", "reached_payment", "completed_order",
        "abandoned_sessions", pct("abandoned_sessions", "added_to_cart").alias("abandonment_rate_pct"),
        "avg_abandoned_cart_value")


def abandonment_summary(abandonment_row: DataFrame) -> DataFrame:
    """The headline columns of ``cart_abandonment``."""
    return abandonment_row.select("total_sessions", "added_to_cart", "completed_order",
                                  "abandonment_rate_pct", "avg_abandoned_cart_value")


def user_abandonment_rate(events: DataFrame, cart: str = CART_STEP,
                          complete: str = COMPLETE_STEP, by: Sequence[str] = ()) -> DataFrame:
    """Users who carted and never completed, over users who carted, across all their sessions.

    ``by`` slices by event columns (such as device_type); a user then counts in each slice with
    the events of that slice.
    """
    per_user = (events.filter(F.col("user_id").isNotNull()).groupBy("user_id", *by)
                .agg(F.bool_or(F.col("event_type") == cart).alias("carted"),
                     F.bool_or(F.col("event_type") == complete).alias("completed")))
    counts = per_user.groupBy(*by).agg(
        F.count_if(F.col("carted")).alias("carted_users"),
        F.count_if(F.col("carted") & ~F.col("completed")).alias("abandoned_users"))
    return counts.select(*by, "carted_users", "abandoned_users",
                         pct("abandoned_users", "carted_users").alias("user_abandonment_rate_pct"))


def abandonment_by_restaurant(events: DataFrame, cart: str = CART_STEP,
                              complete: str = COMPLETE_STEP) -> DataFrame:
    """Per restaurant: sessions that carted there, and those of them that completed no order at all.

    A session that carts at two restaurants counts at both. Repeated events change nothing. Both
    sides are distinct before they meet, so a busy session adds one row per restaurant.
    """
    placed = events.filter(F.col("session_id").isNotNull())
    carts = (placed.filter((F.col("event_type") == cart) & F.col("restaurant_id").isNotNull())
             .select("session_id", "restaurant_id").distinct())
    completed = (placed.filter(F.col("event_type") == complete)
                 .select("session_id").distinct().withColumn("_completed", F.lit(True)))
    counts = (carts.join(completed, "session_id", "left").groupBy("restaurant_id")
              .agg(F.count("*").alias("cart_sessions"),
                   F.count_if(F.col("_completed").isNull()).alias("abandoned_sessions")))
    return (counts.withColumn("abandonment_rate_pct", pct("abandoned_sessions", "cart_sessions"))
            .orderBy("restaurant_id"))


def open_carts(events: DataFrame, cart: str = CART_STEP, complete: str = COMPLETE_STEP) -> DataFrame:
    """Users whose latest cart was not followed by a completed order, with that cart event's own values.

    Events are ordered by time, then id. Both the latest cart and the latest completion are maxima, so a very
    active user is combined before the shuffle, and no user's events are ever sorted.
    """
    at = (F.col("event_timestamp").alias("t"), F.col("event_id").alias("i"))
    latest = (events.filter(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull() & F.col("event_type").isin(cart, complete))
              .groupBy("user_id").agg(
                  F.max(F.when(F.col("event_type") == cart, F.struct(*at, "session_id", "restaurant_id", "cart_value"))).alias("_cart"),
                  F.max(F.when(F.col("event_type") == complete, F.struct(*at))).alias("_done")))
    is_open = F.col("_done").isNull() | (F.col("_done") < F.struct("_cart.t", "_cart.i"))
    return (latest.filter(F.col("_cart").isNotNull() & is_open)
            .select("user_id", "_cart.session_id", "_cart.restaurant_id", "_cart.cart_value", F.col("_cart.t").alias("carted_at")))
