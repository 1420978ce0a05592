"""Order and revenue reports, conversion rates and the dashboard's headline measures.

All money stays in ``decimal(18,2)``; means and rates are exact and rounded half away from zero.
Buyers are reduced to distinct user ids before any join with users or events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions import exact_mean_money, pct, round_money


def _buyers(orders: DataFrame) -> DataFrame:
    """Distinct user ids with at least one order, flagged for a left join."""
    return (orders.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
            .withColumn("_buyer", F.lit(1)))


def top_cities(orders: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cities with the most orders, with revenue; ties by city, NULL city first."""
    return (orders.groupBy("city")
            .agg(F.count("order_id").alias("total_orders"),
                 round_money(F.sum("order_value")).alias("total_revenue"))
            .orderBy(F.desc("total_orders"), F.asc_nulls_first("city")).limit(k))


def orders_by_city(orders: DataFrame) -> DataFrame:
    """Orders, revenue and mean order value for every city, NULL included."""
    return (orders.groupBy("city")
            .agg(F.count("order_id").alias("total_orders"),
                 round_money(F.sum("order_value")).alias("total_revenue"),
                 exact_mean_money("order_value").alias("avg_order_value"))
            .orderBy(F.desc("total_orders"), F.asc_nulls_first("city")))


def payment_method_share(orders: DataFrame) -> DataFrame:
    """Orders per payment method and their share of all orders.

    The share's denominator is a window over the grouped rows, one per payment method.
    """
    counts = orders.groupBy("payment_method").agg(F.count("order_id").alias("total_orders"))
    return (counts.withColumn("pct_share",
                              pct("total_orders", F.sum("total_orders").over(Window.partitionBy())))
            .orderBy(F.desc("total_orders"), F.asc_nulls_first("payment_method")))


def new_vs_repeat(orders: DataFrame) -> DataFrame:
    """Order count and mean value of first against repeat orders, by the stored flag.

    Orders are grouped by the flag itself, so an unknown (NULL) flag gives a second 'Repeat' row.
    """
    return (orders.groupBy("is_first_order")
            .agg(F.count("order_id").alias("total_orders"),
                 exact_mean_money("order_value").alias("avg_order_value"))
            .select(F.when(F.col("is_first_order"), F.lit("New")).otherwise(F.lit("Repeat"))
                    .alias("order_type"), "total_orders", "avg_order_value",
                    F.col("is_first_order").alias("_flag"))
            .orderBy(F.desc_nulls_last("_flag")).drop("_flag"))


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Orders and revenue per ``yyyy-MM`` of the order date."""
    return (orders.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
            .agg(F.count("order_id").alias("total_orders"),
                 round_money(F.sum("order_value")).alias("total_revenue"))
            .orderBy(F.asc_nulls_first("month")))


def revenue_trend(orders: DataFrame) -> DataFrame:
    """Orders and revenue per order date (the session's start date)."""
    return (orders.groupBy("order_date")
            .agg(F.count("order_id").alias("total_orders"),
                 round_money(F.sum("order_value")).alias("total_revenue"))
            .orderBy(F.asc_nulls_first("order_date")))


def total_users(users: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL user ids, optionally per ``by`` profile columns; repeats count once."""
    return users.groupBy(*by).agg(F.count_distinct("user_id").alias("total_users"))


def order_totals(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Order count, revenue and mean order value, optionally sliced by ``by`` order columns."""
    return orders.groupBy(*by).agg(F.count("order_id").alias("total_orders"),
                                   round_money(F.sum("order_value")).alias("total_revenue"),
                                   exact_mean_money("order_value").alias("avg_order_value"))


def conversion_rate(users: DataFrame, orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Registered users with at least one order, over all registered users.

    ``by`` slices by user profile columns, such as city or channel.
    """
    flagged = users.select("user_id", *by).join(_buyers(orders), "user_id", "left")
    return (flagged.groupBy(*by).agg(F.count("user_id").alias("total_users"),
                                     F.count("_buyer").alias("converted_users"))
            .withColumn("conversion_rate_pct", pct("converted_users", "total_users")))


def conversion_by_channel(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Per acquisition channel: registered users, those with an order, and the rate."""
    flagged = users.select("user_id", "channel").join(_buyers(orders), "user_id", "left")
    return (flagged.groupBy("channel")
            .agg(F.count("user_id").alias("total_users"), F.count("_buyer").alias("converted_users"))
            .withColumn("conversion_rate_pct", pct("converted_users", "total_users"))
            .orderBy(F.desc_nulls_last("conversion_rate_pct"), F.asc_nulls_first("channel")))


def conversion_by_device(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per event device: active users, those who ever ordered, and the rate.

    Both sides are reduced to distinct users first: (device, user) from events and user from
    orders. Joining raw events to raw orders would multiply rows per user.
    """
    active = (events.filter(F.col("user_id").isNotNull())
              .select("device_type", "user_id").distinct())
    flagged = active.join(_buyers(orders), "user_id", "left")
    return (flagged.groupBy("device_type")
            .agg(F.count("user_id").alias("total_users"), F.count("_buyer").alias("converted_users"))
            .withColumn("conversion_rate_pct", pct("converted_users", "total_users"))
            .orderBy(F.desc_nulls_last("conversion_rate_pct"), F.asc_nulls_first("device_type")))


def repeat_order_rate(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Orders not flagged as a buyer's first (false or unknown), over all orders, per ``by``."""
    repeat = ~F.coalesce(F.col("is_first_order"), F.lit(False))
    return (orders.groupBy(*by).agg(F.count("order_id").alias("total_orders"),
                                    F.count_if(repeat).alias("repeat_orders"))
            .withColumn("repeat_order_rate_pct", pct("repeat_orders", "total_orders")))


def repeat_buyer_rate(orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """Buyers with at least ``min_orders`` orders, over all buyers (the per-buyer repeat measure)."""
    per_buyer = (orders.filter(F.col("user_id").isNotNull()).groupBy("user_id")
                 .agg(F.count("order_id").alias("_n")))
    return (per_buyer.agg(F.count("*").alias("buyers"),
                          F.count_if(F.col("_n") >= min_orders).alias("repeat_buyers"))
            .withColumn("repeat_buyer_rate_pct", pct("repeat_buyers", "buyers")))


def executive_summary(users: DataFrame, orders: DataFrame) -> DataFrame:
    """One row: all orders, user conversion rate, revenue and mean order value.

    Order rows and registered users (flagged as buyers or not) are stacked and summarised by a
    single aggregate, so the two sources meet without a join.
    """
    order_rows = orders.select("order_id", "order_value",
                               F.lit(None).cast("string").alias("_user"), F.lit(None).cast("int").alias("_buyer"))
    user_rows = (users.select(F.col("user_id").alias("_user")).join(
        _buyers(orders).withColumnRenamed("user_id", "_user"), "_user", "left")
        .select(F.lit(None).cast("string").alias("order_id"),
                F.lit(None).cast("decimal(18,2)").alias("order_value"), "_user", "_buyer"))
    totals = order_rows.unionByName(user_rows).agg(
        F.count("order_id").alias("total_orders"),
        round_money(F.sum("order_value")).alias("total_revenue"),
        exact_mean_money("order_value").alias("avg_order_value"),
        F.count("_user").alias("_users"), F.count("_buyer").alias("_buyers"))
    return totals.select("total_orders", pct("_buyers", "_users").alias("conversion_rate_pct"),
                         "total_revenue", "avg_order_value")


def users_by_city_channel(users: DataFrame) -> DataFrame:
    """Registered users per city and channel with subtotals per city, per channel and overall.

    ``level`` names the grouping, so a NULL city or channel value stays apart from a subtotal.
    """
    level = (F.when(F.grouping_id() == 0, "city_channel").when(F.grouping_id() == 1, "city")
             .when(F.grouping_id() == 2, "channel").otherwise("all"))
    return (users.cube("city", "channel")
            .agg(F.count("user_id").alias("users"), level.alias("level"))
            .select("level", "city", "channel", "users")
            .orderBy("level", F.asc_nulls_first("city"), F.asc_nulls_first("channel")))


def restaurant_performance(events: DataFrame, orders: DataFrame,
                           view: str = "restaurant_view", cart: str = "add_to_cart") -> DataFrame:
    """Per restaurant: sessions viewing and carting it, its orders, revenue and cart-to-order rate.

    Every restaurant named on any event or order has a row. Events shrink to distinct
    (restaurant, session, view/cart/other) triples, with the session dropped for other types, so
    each restaurant keeps one row per viewing or carting session. The event and order sides are
    stacked and summed in one aggregate instead of outer joins.
    """
    tag = (F.when(F.col("event_type") == view, F.lit("view"))
           .when(F.col("event_type") == cart, F.lit("cart")).otherwise(F.lit("other")))
    counted = F.col("_session").isNotNull()
    touched = (events.filter(F.col("restaurant_id").isNotNull())
               .select("restaurant_id", tag.alias("_tag"),
                       F.when(tag != "other", F.col("session_id")).alias("_session"))
               .distinct()
               .groupBy("restaurant_id")
               .agg(F.count_if((F.col("_tag") == "view") & counted).alias("viewed_sessions"),
                    F.count_if((F.col("_tag") == "cart") & counted).alias("carted_sessions"),
                    F.lit(0).cast("long").alias("orders"),
                    F.lit(None).cast("decimal(18,2)").alias("revenue")))
    sold = (orders.filter(F.col("restaurant_id").isNotNull()).groupBy("restaurant_id")
            .agg(F.lit(0).cast("long").alias("viewed_sessions"),
                 F.lit(0).cast("long").alias("carted_sessions"),
                 F.count("order_id").alias("orders"), F.sum("order_value").alias("revenue")))
    combined = (touched.unionByName(sold).groupBy("restaurant_id")
                .agg(F.sum("viewed_sessions").alias("viewed_sessions"),
                     F.sum("carted_sessions").alias("carted_sessions"),
                     F.sum("orders").alias("orders"),
                     round_money(F.sum("revenue")).alias("revenue")))
    return (combined.withColumn("cart_to_order_pct", pct("orders", "carted_sessions"))
            .orderBy("restaurant_id"))
