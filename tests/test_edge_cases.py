"""Edge cases on tiny made-up tables: empty input, user-less dates, restaurants without views."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from plateflow.plans import jobs

EVENTS = ("event_id long, session_id string, user_id string, event_type string, "
          "event_timestamp timestamp_ntz, restaurant_id string, item_id string, cart_value string, "
          "city string, device_type string")
ORDERS = ("order_id string, user_id string, session_id string, order_date date, "
          "order_timestamp timestamp_ntz, order_value decimal(18,2), payment_method string, "
          "restaurant_id string, city string, is_first_order string")
USERS = "user_id string, signup_date date, city string, device_type string, channel string, age_bucket string"
SESSIONS = ("session_id string, user_id string, session_start timestamp_ntz, session_end timestamp_ntz, "
            "session_date date")


def _folder(spark, events, orders=(), users=()):
    folder = tempfile.mkdtemp(prefix="edge-")
    spark.createDataFrame(list(users), USERS).write.parquet(f"{folder}/app_users.parquet")
    spark.createDataFrame([], SESSIONS).write.parquet(f"{folder}/app_sessions.parquet")
    spark.createDataFrame(list(events), EVENTS).write.parquet(f"{folder}/app_events.parquet")
    spark.createDataFrame(list(orders), ORDERS).write.parquet(f"{folder}/food_orders.parquet")
    return folder


def test_no_events(spark):
    root = _folder(spark, [])
    assert jobs.funnel_report(spark, root).count() == 0
    assert [tuple(r) for r in jobs.cart_abandonment_report(spark, root).collect()] == [
        (0, None, None, None, None, None, None, None)]
    assert jobs.active_users_report(spark, root).count() == 0


def test_sessions_without_a_cart_have_no_rate(spark):
    t = dt.datetime(2024, 2, 1, 9, 0)
    root = _folder(spark, [(1, "s1", "u1", "app_open", t, None, None, None, None, "ios"),
                           (2, "s1", "u1", "search", t, None, None, None, None, "ios")])
    row = jobs.cart_abandonment_report(spark, root).first()
    assert (row.total_sessions, row.added_to_cart, row.abandonment_rate_pct,
            row.avg_abandoned_cart_value) == (1, 0, None, None)


def test_date_with_only_userless_events_has_a_zero_row(spark):
    root = _folder(spark, [
        (1, "s1", None, "search", dt.datetime(2024, 2, 10, 9, 0), None, None, None, None, "web"),
        (2, "s2", "u1", "search", dt.datetime(2024, 2, 11, 9, 0), None, None, None, None, "web"),
        (3, "s3", "u1", "search", None, None, None, None, None, "web"),
    ])
    got = {r.activity_date: tuple(r)[1:] for r in jobs.active_users_report(spark, root).collect()}
    assert got == {dt.date(2024, 2, 10): (0, 0, 0), dt.date(2024, 2, 11): (1, 1, 1), None: (1, 0, 0)}


def test_restaurant_seen_only_at_checkout_gets_a_row(spark):
    t = dt.datetime(2024, 3, 1, 12, 0)
    root = _folder(
        spark,
        [(1, "s1", "u1", "checkout_initiated", t, "R0099", None, "10.00", None, "ios"),
         (2, "s2", "u2", "add_to_cart", t, "R0001", "ITM1", "5.00", None, "ios"),
         (3, "s2", "u2", "add_to_cart", t, "R0001", "ITM2", "5.00", None, "ios")],
        [("o1", "u2", "s2", t.date(), t, Decimal("5.00"), "upi", "R0001", None, "True"),
         ("o2", "u3", "s3", t.date(), t, Decimal("7.50"), "upi", "R0001", None, "True")])
    got = {r.restaurant_id: tuple(r)[1:] for r in jobs.restaurant_performance_report(spark, root).collect()}
    assert got == {"R0099": (0, 0, 0, None, None),
                   "R0001": (0, 1, 2, Decimal("12.50"), 200.0)}


def test_rates_round_half_away_from_zero_exactly(spark):
    users = [(f"u{i:02d}", dt.date(2024, 1, 1), None, None, "organic", None) for i in range(32)]
    t = dt.datetime(2024, 1, 2, 8, 0)
    orders = [("o1", "u00", "s1", t.date(), t, Decimal("1.00"), "upi", None, None, "True"),
              ("o2", "u01", "s2", t.date(), t, Decimal("1.01"), "upi", None, None, "False")]
    root = _folder(spark, [], orders, users)
    rate = jobs.conversion_rate_report(spark, root).first()
    assert (rate.total_users, rate.converted_users, rate.conversion_rate_pct) == (32, 2, 6.25)
    summary = jobs.executive_summary_report(spark, root).first()
    assert summary.avg_order_value == Decimal("1.01")
    one_of_32 = _folder(spark, [], orders[:1], users)
    assert jobs.conversion_rate_report(spark, one_of_32).first().conversion_rate_pct == 3.13
