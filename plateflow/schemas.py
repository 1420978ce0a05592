"""Typed tables of the analytics database and the funnel definition."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven steps of the ordering funnel, in order.
FUNNEL_STEPS = (
    "app_open",
    "search",
    "restaurant_view",
    "add_to_cart",
    "checkout_initiated",
    "payment_attempted",
    "order_completed",
)

# Event types that mark the stages of a session's checkout.
CART_STEP = "add_to_cart"
CHECKOUT_STEP = "checkout_initiated"
PAYMENT_STEP = "payment_attempted"
COMPLETE_STEP = "order_completed"

MONEY = T.DecimalType(18, 2)

USERS = T.StructType([
    T.StructField("user_id", T.StringType(), False),
    T.StructField("signup_date", T.DateType()),
    T.StructField("city", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("age_bucket", T.StringType()),
])

SESSIONS = T.StructType([
    T.StructField("session_id", T.StringType(), False),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()),
    T.StructField("session_date", T.DateType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType(), False),
    T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_timestamp", T.TimestampNTZType()),
    T.StructField("restaurant_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("cart_value", MONEY),
    T.StructField("city", T.StringType()),
    T.StructField("device_type", T.StringType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.StringType(), False),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("order_timestamp", T.TimestampNTZType()),
    T.StructField("order_value", MONEY),
    T.StructField("payment_method", T.StringType()),
    T.StructField("restaurant_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("is_first_order", T.BooleanType()),
])

USER_SEGMENTS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("segment_month", T.DateType()),
    T.StructField("segment", T.StringType()),
    T.StructField("orders_30d", T.IntegerType()),
    T.StructField("avg_order_value", MONEY),
    T.StructField("last_order_date", T.DateType()),
])

# Table name -> (schema, key column or None for keyless tables).
TABLES: dict[str, tuple[T.StructType, str | None]] = {
    "users": (USERS, "user_id"),
    "sessions": (SESSIONS, "session_id"),
    "events": (EVENTS, "event_id"),
    "orders": (ORDERS, "order_id"),
    "user_segments": (USER_SEGMENTS, None),
}

# Headline figures per day, kept in step with the stored tables.
DAILY_METRICS = T.StructType([
    T.StructField("new_users", T.LongType()),
    T.StructField("sessions", T.LongType()),
    T.StructField("active_users", T.LongType()),
    T.StructField("orders", T.LongType()),
    T.StructField("revenue", MONEY),
    T.StructField("metric_date", T.DateType()),
])

# The column order of the exported segment file, which differs from the table's.
SEGMENT_EXPORT_COLUMNS = ("user_id", "orders_30d", "avg_order_value", "last_order_date", "segment",
                          "segment_month")
