"""A small hand-built dataset with expected results worked out by hand.

Five users and ten sessions; a session of depth d holds the first d funnel steps one minute apart,
with a cart value from the fourth step on, and depth 7 yields an order. Extra odd rows (a repeated
event, an unlisted type, a padded mixed-case type, a NULL user, a junk amount, a later profile
export, a repeated order) must not change any figure. All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from plateflow.plans import jobs
from plateflow.schemas import FUNNEL_STEPS

AS_OF = dt.date(2024, 6, 30)

USERS = [
    ("u1", dt.date(2024, 1, 1), "Delhi", "android", "organic", "18-24"),
    ("u2", dt.date(2024, 1, 10), "Mumbai", "ios", "organic", "25-34"),
    ("u3", dt.date(2024, 1, 20), "Delhi", "android", "referral", "25-34"),
    ("u4", dt.date(2024, 2, 5), "Pune", "web", "social", "45+"),
    ("u5", dt.date(2024, 6, 30), "Pune", "ios", "social", "35-44"),
    ("u3", dt.date(2024, 1, 20), "Chennai", "web", "email", "25-34"),  # later export, ignored
]

# session, user, start, depth, cart value, payment method
SESSIONS = [
    ("s01", "u1", dt.datetime(2024, 1, 1, 10, 0), 7, "100.00", "upi"),
    ("s02", "u1", dt.datetime(2024, 1, 7, 10, 0), 4, "200.00", None),
    ("s03", "u1", dt.datetime(2024, 1, 31, 23, 58), 7, "300.00", "card"),
    ("s04", "u2", dt.datetime(2024, 1, 10, 12, 0), 2, None, None),
    ("s05", "u2", dt.datetime(2024, 1, 17, 12, 0), 6, "50.01", None),
    ("s06", "u2", dt.datetime(2024, 3, 5, 12, 0), 7, "400.00", "upi"),
    ("s07", "u3", dt.datetime(2024, 1, 20, 9, 0), 5, " 80.00 ", None),
    ("s08", "u4", dt.datetime(2024, 2, 5, 8, 0), 1, None, None),
    ("s09", "u1", dt.datetime(2024, 3, 31, 10, 0), 7, "500.00", "upi"),
    ("s10", "u1", dt.datetime(2024, 6, 29, 10, 0), 7, "600.00", "cod"),
]
FIRST_ORDERS = {"s01", "s06"}
DEVICES = {"u1": "android", "u2": "ios", "u3": "android", "u4": "web"}

EVENT_SCHEMA = ("event_id long, session_id string, user_id string, event_type string, "
                "event_timestamp timestamp_ntz, restaurant_id string, item_id string, "
                "cart_value string, city string, device_type string")


def _events():
    rows, next_id = [], 1
    for sid, uid, start, depth, cart, _ in SESSIONS:
        for i in range(depth):
            value = cart if i >= 3 else None
            rows.append((next_id, sid, uid, FUNNEL_STEPS[i], start + dt.timedelta(minutes=i),
                         "R0001" if i >= 2 else None, "ITM00001" if i == 3 else None, value,
                         "x", DEVICES[uid]))
            next_id += 1
    rows.append(rows[0])  # a repeated delivery
    rows.append((900, "s01", "u1", "app_close", dt.datetime(2024, 1, 1, 10, 7), None, None, None, "x", "android"))
    rows.append((901, "s02", "u1", " Search ", dt.datetime(2024, 1, 7, 10, 1), None, None, None, "x", "android"))
    rows.append((902, "s01", None, "search", dt.datetime(2024, 1, 1, 10, 1), None, None, None, "x", "android"))
    rows.append((903, "s05", "u2", "checkout_initiated", dt.datetime(2024, 1, 17, 12, 4), "R0001", None, "abc", "x", "ios"))
    return rows


def _orders():
    rows = []
    for sid, uid, start, depth, cart, method in SESSIONS:
        if depth == 7:
            rows.append((f"o_{sid}", uid, sid, start.date(), start + dt.timedelta(minutes=6),
                         Decimal(cart.strip()), method, "R0001", "x",
                         "True" if sid in FIRST_ORDERS else "False"))
    rows.append(rows[0])  # a repeated row
    return rows


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    spark.createDataFrame(USERS, "user_id string, signup_date date, city string, device_type string, "
                                 "channel string, age_bucket string").coalesce(1) \
        .write.parquet(f"{folder}/app_users.parquet")
    spark.createDataFrame(
        [(sid, uid, start, start + dt.timedelta(minutes=depth), start.date())
         for sid, uid, start, depth, _, _ in SESSIONS],
        "session_id string, user_id string, session_start timestamp_ntz, session_end timestamp_ntz, "
        "session_date date").write.parquet(f"{folder}/app_sessions.parquet")
    spark.createDataFrame(_events(), EVENT_SCHEMA).write.parquet(f"{folder}/app_events.parquet")
    spark.createDataFrame(
        _orders(), "order_id string, user_id string, session_id string, order_date date, "
                   "order_timestamp timestamp_ntz, order_value decimal(18,2), payment_method string, "
                   "restaurant_id string, city string, is_first_order string") \
        .write.parquet(f"{folder}/food_orders.parquet")
    return folder


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_funnel(spark, root):
    assert rows(jobs.funnel_report(spark, root)) == [
        ("app_open", 4, 100.0, None), ("search", 3, 75.0, 75.0), ("restaurant_view", 3, 75.0, 100.0),
        ("add_to_cart", 3, 75.0, 100.0), ("checkout_initiated", 3, 75.0, 100.0),
        ("payment_attempted", 2, 50.0, 66.67), ("order_completed", 2, 50.0, 100.0)]


def test_top_drop_off_steps_rank_ties_by_name(spark, root):
    assert rows(jobs.top_drop_off_steps_report(spark, root)) == [
        ("add_to_cart", 100.0), ("checkout_initiated", 100.0), ("order_completed", 100.0)]


def test_funnel_losses(spark, root):
    assert rows(jobs.funnel_losses_report(spark, root)) == [
        ("search", 1, 25.0), ("restaurant_view", 0, 0.0), ("add_to_cart", 0, 0.0),
        ("checkout_initiated", 0, 0.0), ("payment_attempted", 1, 33.33), ("order_completed", 0, 0.0)]


def test_cart_abandonment(spark, root):
    assert rows(jobs.cart_abandonment_report(spark, root)) == [
        (10, 8, 7, 6, 5, 3, 37.5, Decimal("110.00"))]


def test_active_users_and_rolling(spark, root):
    daily = {r.activity_date: r for r in jobs.active_users_report(spark, root).collect()}
    assert len(daily) == 11
    assert tuple(daily[dt.date(2024, 1, 20)])[1:] == (1, 1, 1)
    rolling = {r.activity_date: tuple(r)[1:] for r in jobs.rolling_active_users_report(spark, root).collect()}
    assert rolling[dt.date(2024, 1, 20)] == (1, 2, 3)
    assert all(d <= w and d <= m for d, w, m in rolling.values())


def test_weekly_retention(spark, root):
    assert rows(jobs.weekly_retention_report(spark, root)) == [
        ("2024-01-01", 0, 3, 100.0), ("2024-01-01", 1, 1, 33.33), ("2024-01-01", 4, 1, 33.33),
        ("2024-02-01", 0, 1, 100.0)]


def test_order_cohorts_and_cohort_size(spark, root):
    assert rows(jobs.order_cohorts_report(spark, root)) == [
        ("2024-01-01", "2024-01-01", 1, 100.0), ("2024-01-01", "2024-03-01", 2, 200.0),
        ("2024-01-01", "2024-06-01", 1, 100.0)]
    assert [r[-1] for r in rows(jobs.cohort_size_retention_report(spark, root))] == [33.33, 66.67, 33.33]


def test_user_segmentation_and_churn(spark, root):
    seg = {r.user_id: r for r in jobs.user_segmentation_report(spark, root, AS_OF).collect()}
    assert (seg["u1"].total_orders, seg["u1"].avg_order_value, seg["u1"].total_revenue,
            seg["u1"].days_since_last_order, seg["u1"].user_segment) == (4, Decimal("375.00"),
                                                                         Decimal("1500.00"), 1, "Regular")
    assert (seg["u2"].total_orders, seg["u2"].days_since_last_order, seg["u2"].user_segment) == (1, 117, "Casual")
    assert seg["u3"].city == "delhi" and seg["u3"].channel == "referral"
    assert {seg[u].user_segment for u in ("u3", "u4", "u5")} == {"Churned"}
    assert seg["u5"].total_orders == 0 and seg["u5"].avg_order_value is None
    assert rows(jobs.churned_users_report(spark, root)) == [(4,)]


def test_order_reports(spark, root):
    assert sorted(rows(jobs.payment_method_share_report(spark, root))) == [
        ("card", 1, 20.0), ("cod", 1, 20.0), ("upi", 3, 60.0)]
    assert rows(jobs.new_vs_repeat_report(spark, root)) == [
        ("New", 2, Decimal("250.00")), ("Repeat", 3, Decimal("466.67"))]
    assert rows(jobs.monthly_revenue_report(spark, root)) == [
        ("2024-01", 2, Decimal("400.00")), ("2024-03", 2, Decimal("900.00")),
        ("2024-06", 1, Decimal("600.00"))]


def test_conversion(spark, root):
    assert sorted(rows(jobs.conversion_by_channel_report(spark, root))) == [
        ("organic", 2, 2, 100.0), ("referral", 1, 0, 0.0), ("social", 2, 0, 0.0)]
    assert sorted(rows(jobs.conversion_by_device_report(spark, root))) == [
        ("android", 2, 1, 50.0), ("ios", 1, 1, 100.0), ("web", 1, 0, 0.0)]


def test_measures(spark, root):
    assert rows(jobs.executive_summary_report(spark, root)) == [
        (5, 40.0, Decimal("1900.00"), Decimal("380.00"))]
    assert rows(jobs.conversion_rate_report(spark, root)) == [(5, 2, 40.0)]
    assert rows(jobs.user_abandonment_rate_report(spark, root)) == [(3, 1, 33.33)]
    assert rows(jobs.repeat_order_rate_report(spark, root)) == [(5, 3, 60.0)]


def test_periodic_segments(spark, root):
    got = sorted((r.user_id, str(r.segment_month), r.segment)
                 for r in jobs.periodic_segments_report(spark, root).collect())
    assert got == [("u1", "2024-01-01", "casual"), ("u1", "2024-01-01", "casual"),
                   ("u1", "2024-03-01", "casual"), ("u2", "2024-03-01", "casual")]


def test_orders_from_events_match_the_orders(spark, root):
    derived = {r.session_id: r for r in jobs.orders_from_events_job(spark, root).collect()}
    assert sorted(derived) == ["s01", "s03", "s06", "s09", "s10"]
    assert derived["s03"].order_date == dt.date(2024, 1, 31)
    assert derived["s03"].order_timestamp == dt.datetime(2024, 2, 1, 0, 4)
    assert derived["s09"].order_value == Decimal("500.00") and derived["s09"].user_id == "u1"


def test_first_order_flags_by_time(spark, root):
    flags = {r.order_id: r.is_first_order for r in jobs.flag_first_orders_job(spark, root).collect()}
    assert flags == {"o_s01": True, "o_s03": False, "o_s06": True, "o_s09": False, "o_s10": False}


def test_inactivity_visits_cut_on_gaps_only(spark, root):
    visits = rows(jobs.sessions_by_inactivity_gap_job(spark, root).orderBy("user_id", "visit_start"))
    by_user = {}
    for user, start, end, count in visits:
        by_user.setdefault(user, []).append((start, count))
    # s03 crosses midnight and stays one visit; every session is its own visit.
    assert len(by_user["u1"]) == 5 and len(by_user["u2"]) == 3
    assert (dt.datetime(2024, 1, 31, 23, 58), 7) in by_user["u1"]


def test_measures_slice_by_columns(spark, root):
    from plateflow.operators import abandonment, activity, revenue
    from plateflow.plans.tables import loaded_events, loaded_orders, loaded_users
    users, orders = loaded_users(spark, root), loaded_orders(spark, root)
    by_channel = {r.channel: tuple(r)[1:] for r in revenue.conversion_rate(users, orders, ["channel"]).collect()}
    assert by_channel == {"organic": (2, 2, 100.0), "referral": (1, 0, 0.0), "social": (2, 0, 0.0)}
    by_method = {r.payment_method: r.total_orders for r in revenue.order_totals(orders, ["payment_method"]).collect()}
    assert by_method == {"upi": 3, "card": 1, "cod": 1}
    events = loaded_events(spark, root)
    by_device = {r.device_type: tuple(r)[1:] for r in
                 abandonment.user_abandonment_rate(events, by=["device_type"]).collect()}
    assert by_device == {"android": (2, 1, 50.0), "ios": (1, 0, 0.0), "web": (0, 0, None)}
    jan20 = [tuple(r) for r in activity.daily_active_users(events, ["device_type"]).collect()
             if r.activity_date == dt.date(2024, 1, 20)]
    assert jan20 == [(dt.date(2024, 1, 20), "android", 1)]


def test_nan_becomes_null_before_loading(spark):
    from plateflow.operators.loading import nan_to_null
    df = spark.createDataFrame([(1, float("nan")), (2, 1.5), (3, None)], "id int, v double")
    assert [r.v for r in nan_to_null(df).orderBy("id").collect()] == [None, 1.5, None]
