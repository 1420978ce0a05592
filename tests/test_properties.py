"""Properties that must hold on any data: bounds, partitions of users, and independence from row
order, shuffle partitioning and the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plateflow.operators import activity, funnel, retention
from plateflow.plans import jobs
from plateflow.plans.tables import loaded_events, loaded_orders, loaded_users


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_daily_never_exceeds_weekly_or_monthly(spark, root):
    rows = jobs.rolling_active_users_report(spark, root).collect()
    assert rows and all(r.DAU <= r.WAU and r.DAU <= r.MAU for r in rows)


def test_week_zero_is_the_whole_cohort(spark, root):
    rows = jobs.weekly_retention_report(spark, root).filter("week_number = 0").collect()
    assert rows and all(r.retention_rate_pct == 100.0 for r in rows)


def test_segments_partition_the_users(spark, root):
    users = loaded_users(spark, root, ["user_id"]).count()
    by_segment = jobs.revenue_by_segment_report(spark, root).agg(F.sum("total_users")).first()[0]
    assert by_segment == users


def test_each_buyer_has_exactly_one_first_order(spark, root):
    flags = jobs.flag_first_orders_job(spark, root)
    per_user = flags.groupBy("user_id").agg(F.count_if("is_first_order").alias("firsts"))
    assert per_user.filter("firsts <> 1").count() == 0
    assert flags.count() == loaded_orders(spark, root, columns=["order_id"]).count()


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is None, str(v)) for v in row])


def test_row_order_and_partitioning_do_not_matter(spark, root):
    events = loaded_events(spark, root, unique=False)
    shuffled = events.repartition(3).orderBy(F.rand(7))
    assert _rows(funnel.funnel(events)) == _rows(funnel.funnel(shuffled))
    assert _rows(retention.weekly_retention(events)) == _rows(retention.weekly_retention(shuffled))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        narrow = _rows(activity.rolling_active_users(events))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert narrow == _rows(activity.rolling_active_users(events))


def test_session_time_zone_does_not_move_days(spark, root):
    before = _rows(jobs.active_users_report(spark, root))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        after = _rows(jobs.active_users_report(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert before == after
