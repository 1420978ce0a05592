"""Operators against small tables whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from plateflow.operators import abandonment, activity, derive, retention, revenue, segments, visits

EVENTS = "event_id long, user_id string, session_id string, event_type string, event_timestamp timestamp_ntz, restaurant_id string, cart_value double"
ORDERS = "order_id string, user_id string, order_timestamp timestamp_ntz, order_date date, order_value decimal(18,2)"


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute)


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_abandonment_counts_a_session_at_each_restaurant(spark):
    events = spark.createDataFrame([
        (1, "u", "a", "add_to_cart", at(1), "r1", 1.0), (1, "u", "a", "add_to_cart", at(1), "r1", 1.0),
        (2, "u", "a", "add_to_cart", at(1), "r2", 1.0), (3, "u", "a", "order_completed", at(1), None, 1.0),
        (4, "u", "b", "add_to_cart", None, "r1", 1.0), (5, "u", "c", "add_to_cart", at(1), "r1", None),
        (6, "u", None, "add_to_cart", at(1), "r1", 1.0), (7, "u", "d", "add_to_cart", at(1), None, 1.0)], EVENTS)
    assert rows(abandonment.abandonment_by_restaurant(events)) == [("r1", 3, 2, 66.67), ("r2", 1, 0, 0.0)]


def test_weekly_users_count_once_per_week_from_monday(spark):
    # 1 and 8 January 2024 are Mondays.
    events = spark.createDataFrame([
        (1, "a", "s", "x", at(1), None, None), (2, "a", "s", "x", at(7, 23), None, None), (3, "a", "s", "x", at(8), None, None),
        (4, "b", "s", "x", at(2), None, None), (5, "ghost", "s", "x", at(2), None, None), (6, None, "s", "x", at(2), None, None),
        (7, "b", "s", "x", None, None, None)], EVENTS)
    users = spark.createDataFrame([("a", "ads"), ("b", None), ("c", "ads")], "user_id string, channel string")
    assert rows(activity.weekly_active_users_by_channel(events, users)) == [
        (dt.date(2024, 1, 1), None, 1), (dt.date(2024, 1, 1), "ads", 1), (dt.date(2024, 1, 8), "ads", 1)]


def test_first_order_ties_go_to_the_smaller_id(spark):
    orders = spark.createDataFrame([("o2", "u", at(1), None, None), ("o1", "u", at(1), None, None), ("o0", "u", at(2), None, None),
                                    ("o3", None, at(1), None, None)], ORDERS)
    assert dict((r[0], r[2]) for r in rows(derive.flag_first_orders(orders))) == {"o0": False, "o1": True, "o2": False, "o3": False}


def test_session_length_weighs_sessions_not_users(spark):
    sessions = spark.createDataFrame([
        ("a", "u", at(1), at(1, 0, 1)), ("b", "u", at(1), at(1, 0, 2)), ("c", "v", at(1), at(1, 0, 6)),
        ("d", "v", at(1), None), ("e", "ghost", at(1), None), ("f", None, at(1), None)],
        "session_id string, user_id string, session_start timestamp_ntz, session_end timestamp_ntz")
    users = spark.createDataFrame([("u", "ios"), ("v", "ios")], "user_id string, device_type string")
    assert rows(visits.session_length_by_device(sessions, users)) == [(None, 2, 0, None, None), ("ios", 4, 3, 180.0, 360)]


def test_context_is_carried_over_buckets_and_not_between_sessions(spark):
    events = spark.createDataFrame([
        (1, "u", "s", "x", at(1, 1), "r1", None), (2, "u", "s", "x", at(1, 5), None, 2.0), (3, "u", "s", "x", at(1, 5), None, None),
        (4, "u", "t", "x", at(1, 6), None, None), (5, "u", None, "x", at(1, 1), "r9", None), (6, "u", None, "x", at(1, 1), None, None),
        (7, "u", "s", "x", None, None, None)], EVENTS)
    got = {r[0]: r[3:] for r in rows(derive.carry_session_context(events))}
    assert got == {1: ("r1", None), 2: ("r1", 2.0), 3: ("r1", 2.0), 4: (None, None), 5: ("r9", None), 6: (None, None), 7: (None, None)}


def test_a_very_active_user_is_split_when_profiles_are_joined(spark, tmp_path):
    # One user has nearly all events, written as many files; thresholds are lowered to this size.
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2000"}
    before = {k: spark.conf.get(k, None) for k in low}
    spark.range(40_000).selectExpr("id AS event_id", "if(id % 50 = 0, id % 1000, 7) AS user_id").repartition(12).write.parquet(str(tmp_path / "e"))
    spark.range(1000).selectExpr("id AS user_id", "'x' AS city", "'y' AS device_type").write.parquet(str(tmp_path / "u"))
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        users = spark.read.parquet(str(tmp_path / "u")).groupBy("user_id").agg({"city": "max", "device_type": "max"}).toDF("user_id", "city", "device_type")
        joined = derive.enrich_events(spark.read.parquet(str(tmp_path / "e")), users)
        assert len(joined.collect()) == 40_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def day(month: int, number: int = 1) -> dt.date:
    return dt.date(2024, month, number)


def order_rows(spark, *orders):
    """Orders from (user, date, value), numbered o0, o1 and so on."""
    return spark.createDataFrame([(f"o{i}", user, date, None if value is None else Decimal(value)) for i, (user, date, value) in enumerate(orders)],
                                 "order_id string, user_id string, order_date date, order_value decimal(18,2)")


def test_segments_change_through_months_without_orders(spark):
    orders = order_rows(spark, *[("a", day(1), "1")] * 4, ("a", day(3), "1"), ("b", day(1), "1"), ("b", day(2), "1"), (None, day(6), "1"))
    assert rows(segments.segment_transitions(orders)) == [
        (day(1), "casual", "casual", 1), (day(1), "regular", "none", 1), (day(2), "casual", "none", 1), (day(2), "none", "casual", 1)]
    assert rows(segments.segment_transitions(orders.limit(0))) == []


def test_days_to_the_first_order(spark):
    users = spark.createDataFrame([("a", "ads", day(1)), ("b", "ads", day(1, 10)), ("c", None, day(1, 5)), ("d", "ads", None), ("e", "mail", day(1))],
                                  "user_id string, channel string, signup_date date")
    orders = order_rows(spark, ("a", day(2), "1"), ("a", day(1, 8), "1"), ("b", day(1, 9), "1"), ("c", day(1, 13), "1"), ("d", day(1), "1"), ("ghost", day(1), "1"))
    assert rows(retention.time_to_first_order(users, orders)) == [(None, 1, 8.0, 8, 8, 0), ("ads", 2, 3.0, -1, 7, 1)]


def test_cohort_value_fills_months_without_orders(spark):
    users = spark.createDataFrame([("a", day(1)), ("b", day(1, 31)), ("c", day(1)), ("d", day(2)), ("e", None)], "user_id string, signup_date date")
    orders = order_rows(spark, ("a", day(1), "10"), ("b", day(3), "0.05"), ("a", dt.date(2023, 12, 31), "99"), ("e", day(1), "9"), ("ghost", day(1), "9"))
    assert rows(retention.cohort_revenue_ltv(users, orders)) == [
        ("2024-01", 0, 3, Decimal("10.00"), Decimal("10.00"), Decimal("3.33")), ("2024-01", 1, 3, Decimal("0.00"), Decimal("10.00"), Decimal("3.33")),
        ("2024-01", 2, 3, Decimal("0.05"), Decimal("10.05"), Decimal("3.35"))]


def test_top_tenth_includes_ties(spark):
    # Of 11 users the second highest spend is the bar; two users share it.
    users = spark.createDataFrame([(f"u{i}",) for i in range(11)], "user_id string")
    orders = order_rows(spark, ("u0", day(1), "50"), ("u1", day(1), "30"), ("u2", day(1), "30"), ("u3", day(1), "10"), ("u4", day(1), None), ("ghost", day(1), "1000"))
    assert rows(segments.revenue_concentration(users, orders)) == [(11, 3, Decimal("110.00"), Decimal("120.00"), 91.67)]


def test_power_users_rank_ties_by_id_and_unknown_spend_last(spark):
    users = spark.createDataFrame([("a", None, "ads"), ("b", "x", None), ("c", "x", "ads"), ("d", "x", "ads")], "user_id string, city string, channel string")
    orders = order_rows(spark, *[("b", day(1), "5"), ("a", day(1), "5"), ("c", day(1), None), ("ghost", day(1), "50")] * 2, ("d", day(1), "100"))
    assert rows(segments.power_users(users, orders, min_orders=2)) == [
        ("a", None, "ads", 2, Decimal("10.00")), ("b", "x", None, 2, Decimal("10.00")), ("c", "x", "ads", 2, None)]


def test_scores_of_few_buyers_with_ties_and_a_missing_date(spark):
    # Places 1, 2 and 3 of three buyers score 2, 4 and 5; the buyer without a date counts as the most recent.
    users = spark.createDataFrame([("a",), ("b",), ("c",), ("idle",)], "user_id string")
    orders = order_rows(spark, ("a", day(1), "10"), ("b", day(1), "10"), ("c", None, "1"), ("ghost", day(1), "1"))
    scores = segments.rfm_scores(users, orders, day(1, 31)).orderBy("user_id")
    assert rows(scores.select("user_id", "recency_days", "r_score", "f_score", "m_score")) == [("a", 30, 2, 2, 4), ("b", 30, 4, 4, 5), ("c", None, 5, 5, 2)]
    assert rows(segments.rfm_scores(users, orders.limit(0), day(1))) == []


def test_subtotals_keep_missing_values_apart(spark):
    users = spark.createDataFrame([("a", "x", "ads"), ("b", None, "ads"), ("c", "x", None)], "user_id string, city string, channel string")
    got = rows(revenue.users_by_city_channel(users))
    assert len(got) == 8 and set(got) == {
        ("city_channel", "x", "ads", 1), ("city_channel", None, "ads", 1), ("city_channel", "x", None, 1), ("city", "x", None, 2),
        ("city", None, None, 1), ("channel", None, "ads", 2), ("channel", None, None, 1), ("all", None, None, 3)}


def test_channel_retention_drops_unknown_users(spark):
    events = spark.createDataFrame([(i, user, "s", "x", when, None, None) for i, (user, when) in enumerate(
        [("a", at(1)), ("a", at(8)), ("a", at(9)), ("c", at(2)), ("b", at(3)), ("ghost", at(1)), (None, at(1)), ("c", None)])], EVENTS)
    users = spark.createDataFrame([("a", "ads"), ("b", None), ("c", "ads")], "user_id string, channel string")
    assert rows(retention.retention_by_channel(events, users)) == [(None, 0, 1, 100.0), ("ads", 0, 2, 100.0), ("ads", 1, 1, 50.0)]
