"""Load jobs, keyed appends, CSV binding, JDBC export and streaming ingest."""

from __future__ import annotations

import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plateflow.plans import expected_sql as sql
from plateflow.plans import loads
from plateflow.plans.tables import RAW_EVENTS, RAW_USERS
from plateflow.sources.parquet import read_table
from plateflow.streaming import ingest, live
from tests.compare import assert_same_rows

LOAD_CASES = {
    "load_users": (loads.load_users_job, sql.LOAD_USERS_SQL),
    "load_sessions": (loads.load_sessions_job, sql.LOAD_SESSIONS_SQL),
    "load_events": (loads.load_events_job, sql.LOAD_EVENTS_SQL),
    "load_orders": (loads.load_orders_job, sql.LOAD_ORDERS_SQL),
    "load_user_segments": (loads.load_user_segments_job, sql.LOAD_USER_SEGMENTS_SQL),
    "clean_event_cart_values": (loads.clean_event_cart_values_job, sql.CLEAN_EVENT_CART_VALUES_SQL),
    "quarantine_rejected_values": (loads.quarantine_rejected_values_job, sql.QUARANTINE_REJECTED_VALUES_SQL),
    "table_row_counts": (loads.table_row_counts_job, sql.TABLE_ROW_COUNTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(LOAD_CASES))
def test_load_matches_sql(spark, data_dir, name, folder):
    job, statement = LOAD_CASES[name]
    root = f"{data_dir}/{folder}"
    assert_same_rows(job(spark, root), root, statement)


def test_reload_keeps_keyed_tables_and_doubles_segments(spark, data_dir):
    root = f"{data_dir}/odd"
    warehouse = loads.load_all(loads.new_warehouse(spark, "twice"), root)
    before = {name: df.count() for name, df in warehouse.row_counts().items()}
    loads.load_users(warehouse, read_table(spark, root, RAW_USERS, file_order=True))
    loads.load_events(warehouse, read_table(spark, root, RAW_EVENTS))
    loads.load_user_segments(warehouse, warehouse.table("orders"), f"{tempfile.mkdtemp()}/again")
    after = {name: df.count() for name, df in warehouse.row_counts().items()}
    assert after["users"] == before["users"]
    assert after["events"] == before["events"]
    assert after["user_segments"] == 2 * before["user_segments"]
    assert warehouse.table("users").select("user_id").distinct().count() == after["users"]


def test_create_tables_twice_keeps_rows(spark, data_dir):
    warehouse = loads.load_all(loads.new_warehouse(spark, "create"), f"{data_dir}/sf0.001")
    users = warehouse.table("users").count()
    columns = warehouse.create_tables()
    assert warehouse.table("users").count() == users
    got = {(r.table_name, r.column_name): (r.data_type, r.ordinal) for r in columns.collect()}
    assert got[("events", "cart_value")] == ("decimal(18,2)", 8)
    assert got[("orders", "is_first_order")] == ("boolean", 10)
    assert got[("sessions", "session_start")] == ("timestamp_ntz", 3)
    assert got[("events", "event_id")] == ("long", 1)
    assert got[("user_segments", "orders_30d")] == ("int", 4)
    assert len(got) == 37


def test_jdbc_export_counts_equal_loaded_tables_and_rerun_is_idempotent(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert_same_rows(loads.export_tables_jdbc_job(spark, root), root, sql.TABLE_ROW_COUNTS_SQL)
    warehouse = loads.load_all(loads.new_warehouse(spark, "jdbc"), root)
    url = "jdbc:derby:memory:plateflow_test_rerun;create=true"
    first = {r.table_name: r.row_count
             for r in loads.export_tables_jdbc(warehouse, url, "org.apache.derby.jdbc.EmbeddedDriver").collect()}
    second = {r.table_name: r.row_count
              for r in loads.export_tables_jdbc(warehouse, url, "org.apache.derby.jdbc.EmbeddedDriver").collect()}
    for name in ("users", "sessions", "events", "orders"):
        assert second[name] == first[name]
    assert second["user_segments"] == 2 * first["user_segments"]


STREAM_CASES = {
    "stream_events_ingest": (ingest.stream_events_ingest_job, sql.LOAD_EVENTS_SQL),
    "stream_orders_ingest": (ingest.stream_orders_ingest_job, sql.LOAD_ORDERS_SQL),
    "stream_daily_active_users": (live.stream_daily_active_users_job, sql.STREAM_DAILY_ACTIVE_USERS_SQL),
    "stream_funnel": (live.stream_funnel_job, sql.STREAM_FUNNEL_SQL),
    "stream_hourly_revenue": (live.stream_hourly_revenue_job, sql.STREAM_HOURLY_REVENUE_SQL),
    "stream_session_abandonment": (live.stream_session_abandonment_job,
                                   sql.STREAM_SESSION_ABANDONMENT_SQL),
}


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_final_result_matches_sql(spark, data_dir, name):
    job, statement = STREAM_CASES[name]
    root = f"{data_dir}/sf0.001"
    assert_same_rows(job(spark, root), root, statement)


@pytest.mark.parametrize("name", ["stream_events_ingest", "stream_orders_ingest",
                                  "stream_daily_active_users", "stream_funnel", "stream_hourly_revenue",
                                  "stream_session_abandonment"])
def test_stream_on_odd_tables(spark, data_dir, name):
    job, statement = STREAM_CASES[name]
    root = f"{data_dir}/odd"
    assert_same_rows(job(spark, root), root, statement)


def test_event_ingest_survives_stop_and_restart(spark, data_dir):
    """Files arrive one per batch; the query is stopped after the first and restarted."""
    source = f"{data_dir}/sf0.01"
    landing = tempfile.mkdtemp()
    table = pq.read_table(f"{source}/app_events.parquet")
    n = table.num_rows
    slices = [table.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4) for i in range(4)]
    # A made-up redelivery: rows of the first file arrive again in the last one.
    slices[3] = pa.concat_tables([slices[3], slices[0].slice(0, 50)])
    for i, part in enumerate(slices):
        pq.write_table(part, f"{landing}/app_events_{i}.parquet")
    warehouse, checkpoint = loads.new_warehouse(spark, "restart"), f"{tempfile.mkdtemp()}/ckpt"

    first = ingest.ingest_events(warehouse, landing, checkpoint, max_files_per_trigger=1,
                                 processing_time="1 second")
    deadline = time.time() + 60
    while time.time() < deadline and not any(p["numInputRows"] > 0 for p in first.recentProgress):
        time.sleep(0.2)
    first.stop()
    partial = warehouse.table("events").count()
    assert 0 < partial < n

    ingest.ingest_events(warehouse, landing, checkpoint, max_files_per_trigger=1).awaitTermination()
    assert_same_rows(warehouse.table("events"), source, sql.LOAD_EVENTS_SQL)


def test_streaming_stored_events_adds_none(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    warehouse = loads.new_warehouse(spark, "stored")
    loads.load_events(warehouse, read_table(spark, root, RAW_EVENTS))
    ingest.ingest_events(warehouse, root, f"{tempfile.mkdtemp()}/ckpt").awaitTermination()
    assert_same_rows(warehouse.table("events"), root, sql.LOAD_EVENTS_SQL)


def test_csv_exports_load_like_parquet_exports(spark, data_dir):
    root, folder = f"{data_dir}/sf0.001", tempfile.mkdtemp()
    warehouse = loads.new_warehouse(spark, "csv")
    for table, raw, statement in [("users", RAW_USERS, sql.LOAD_USERS_SQL), ("events", RAW_EVENTS, sql.LOAD_EVENTS_SQL)]:
        rows = read_table(spark, root, raw).toPandas()
        rows[rows.columns[::-1]].to_csv(f"{folder}/{table}.csv", index=False)  # columns in another order
        for _ in range(2):
            loads.load_csv(warehouse, table, f"{folder}/{table}.csv")
        assert_same_rows(warehouse.table(table), root, statement)


def test_metric_views_answer_sql(spark, data_dir):
    from plateflow.plans import views
    from plateflow.plans.tables import loaded_users
    root = f"{data_dir}/sf0.01"
    counts = {r.view_name: r.row_count for r in views.register_metric_views_job(spark, root).collect()}
    assert set(counts) == set(views.VIEW_NAMES)
    assert_same_rows(spark.sql("SELECT * FROM vw_funnel_analysis"), root, sql.FUNNEL_SQL)
    assert_same_rows(spark.sql("SELECT * FROM vw_cart_abandonment"), root, sql.CART_ABANDONMENT_SQL)
    assert counts["vw_user_segmentation"] == loaded_users(spark, root).count()


def test_dashboard_refresh_writes_every_dataset(spark, data_dir):
    from plateflow.plans import dashboard
    root = f"{data_dir}/sf0.01"
    written = {r.dataset: r.row_count for r in dashboard.refresh_dashboard_datasets_job(spark, root).collect()}
    assert len(written) == 18 and all(n > 0 for n in written.values())
    assert written["executive_summary"] == 1 and written["funnel"] == 7


def test_sessions_reopened_after_closing_merge_into_one_row(spark, data_dir):
    """A session that gets events after it was emitted is emitted again and merged."""
    landing, outputs = tempfile.mkdtemp(), tempfile.mkdtemp()
    table = pq.read_table(f"{data_dir}/sf0.001/app_events.parquet")
    n = table.num_rows
    pq.write_table(table.slice(0, n // 2), f"{landing}/app_events_0.parquet")
    target, checkpoint = f"{outputs}/out", f"{outputs}/ckpt"
    live.close_all_sessions(spark, landing, target, checkpoint, idle="1 second")
    first = spark.read.parquet(target).count()
    pq.write_table(table.slice(n // 2), f"{landing}/app_events_1.parquet")
    live.close_all_sessions(spark, landing, target, checkpoint, idle="1 second")
    assert spark.read.parquet(target).count() >= first
    assert_same_rows(live.merged_sessions(spark.read.parquet(target)), f"{data_dir}/sf0.001",
                     sql.STREAM_SESSION_ABANDONMENT_SQL)


def test_live_metric_resumes_from_its_checkpoint(spark, data_dir):
    """Daily active users over two arrivals of files, with a restart in between."""
    source = f"{data_dir}/sf0.001"
    landing, outputs = tempfile.mkdtemp(), tempfile.mkdtemp()
    table = pq.read_table(f"{source}/app_events.parquet")
    n = table.num_rows
    pq.write_table(table.slice(0, n // 2), f"{landing}/app_events_0.parquet")
    target, checkpoint = f"{outputs}/dau", f"{outputs}/ckpt"
    live.start_snapshots(live.daily_active_users(ingest.read_stream(spark, landing, "app_events")),
                         target, checkpoint).awaitTermination()
    first = {r.activity_date: r.dau for r in live.latest_snapshot(spark, target).collect()}
    pq.write_table(table.slice(n // 2), f"{landing}/app_events_1.parquet")
    live.start_snapshots(live.daily_active_users(ingest.read_stream(spark, landing, "app_events")),
                         target, checkpoint).awaitTermination()
    final = live.latest_snapshot(spark, target)
    assert sum(first.values()) < sum(r.dau for r in final.collect())
    assert_same_rows(final, source, sql.STREAM_DAILY_ACTIVE_USERS_SQL)


def test_streams_read_tables_of_part_files(spark, data_dir):
    """A large table is a folder of part files; streams give the same result as on single files."""
    source, parts = f"{data_dir}/sf0.001", tempfile.mkdtemp()
    for name in ("app_events", "food_orders"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{parts}/{name}.parquet")
    for job, statement in [(ingest.stream_events_ingest_job, sql.LOAD_EVENTS_SQL), (ingest.stream_orders_ingest_job, sql.LOAD_ORDERS_SQL),
                           (live.stream_daily_active_users_job, sql.STREAM_DAILY_ACTIVE_USERS_SQL), (live.stream_funnel_job, sql.STREAM_FUNNEL_SQL),
                           (live.stream_hourly_revenue_job, sql.STREAM_HOURLY_REVENUE_SQL),
                           (live.stream_session_abandonment_job, sql.STREAM_SESSION_ABANDONMENT_SQL)]:
        assert_same_rows(job(spark, parts), source, statement)


def test_stored_tables_outlive_their_catalog(spark, data_dir):
    """Another process knows no table of the first one, only the folder: it finds all rows and adds none twice."""
    from plateflow.plans.tables import loaded_users
    from plateflow.schemas import TABLES
    from plateflow.sources.catalog import Warehouse

    users, folder = loaded_users(spark, f"{data_dir}/sf0.001"), tempfile.mkdtemp()
    first = Warehouse(spark, "kept_once", folder)
    first.create_tables()
    first.append_new("users", users)
    for name in TABLES:  # the catalog forgets them; their files stay
        spark.sql(f"DROP TABLE kept_once.{name}")
    second = Warehouse(spark, "kept_twice", folder)
    second.create_tables()
    assert second.table("users").count() == users.count()
    second.append_new("users", users)
    assert second.table("users").count() == users.count()


def test_session_settings_given_outside_survive(spark):
    from plateflow.session import build_session

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    assert build_session().conf.get("spark.sql.shuffle.partitions") == "13"
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_visits_keep_events_with_tied_times_together(spark):
    from datetime import datetime, timedelta

    from plateflow.operators.derive import sessions_by_inactivity_gap

    start = datetime(2024, 3, 1, 9, 5)
    times = [start] * 3 + [start + timedelta(minutes=40)] * 605
    events = spark.createDataFrame([("u", t) for t in times], "user_id string, event_timestamp timestamp_ntz").repartition(7)
    visits = sessions_by_inactivity_gap(events).orderBy("visit_start").collect()
    assert [(v.visit_start, v.event_count) for v in visits] == [(times[0], 3), (times[-1], 605)]
