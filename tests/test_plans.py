"""Physical plan properties that matter at scale: no Python in reports, pruned scans, few scans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from plateflow.operators.loading import first_per_key
from plateflow.operators.suggestions import recommend_restaurants
from plateflow.plans import jobs, loads
from plateflow.schemas import EVENTS
from plateflow.session import fresh_dir
from plateflow.streaming.dashboard import start_live_dashboard

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "MapInArrow")

REPORTS = [name for name in dir(jobs) if name.endswith(("_report", "_job"))
           and name not in ("churn_propensity_report", "rfm_clusters_report", "rfm_scores_report",
                            "revenue_concentration_report")]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_without_python(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_funnel_reads_two_columns_with_pushed_filters(spark, data_dir):
    plan = plan_text(jobs.funnel_report(spark, f"{data_dir}/sf0.001"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas == ["user_id:string,event_type:string"]
    assert "IsNotNull(user_id)" in plan


@pytest.mark.parametrize("report", [jobs.step_transition_times_report, jobs.approx_rolling_active_users_report,
                                    jobs.approx_top_restaurants_report])
def test_events_are_scanned_once(spark, data_dir, report):
    assert plan_text(report(spark, f"{data_dir}/sf0.001")).count("FileScan parquet") == 1


def test_weekly_retention_scans_events_once(spark, data_dir):
    plan = plan_text(jobs.weekly_retention_report(spark, f"{data_dir}/sf0.001"))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<user_id:string,event_timestamp:timestamp_ntz>" in plan


def test_conversion_by_device_joins_deduplicated_sides(spark, data_dir):
    df = jobs.conversion_by_device_report(spark, f"{data_dir}/sf0.001")
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.index("Join LeftOuter")
    below = optimized[join_at:]
    assert below.count("Aggregate") >= 2


def test_loading_events_shuffles_whole_rows_once(spark, monkeypatch):
    """The aggregate that merges copies leaves rows where the join with stored keys needs them."""
    warehouse = loads.new_warehouse(spark, "load_plan")
    plans = []
    insert = DataFrameWriter.insertInto
    monkeypatch.setattr(DataFrameWriter, "insertInto", lambda self, *args, **more: (plans.append(plan_text(self._df)), insert(self, *args, **more)))
    raw = spark.createDataFrame([(i, *[None] * (len(EVENTS) - 1)) for i in range(9)], ", ".join(f"{f.name} {'string' if f.name == 'cart_value' else f.dataType.simpleString()}" for f in EVENTS))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        loads.load_events(warehouse, raw.repartition(2, F.rand()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plans[0].count("Exchange hashpartitioning(event_id") == 2  # the rows, and the stored keys


def test_loading_events_shuffles_only_copies_where_they_are_few(spark, monkeypatch):
    warehouse = loads.new_warehouse(spark, "copies_plan")
    plans = []
    insert = DataFrameWriter.insertInto
    monkeypatch.setattr(DataFrameWriter, "insertInto", lambda self, *args, **more: (plans.append(plan_text(self._df)), insert(self, *args, **more)))
    raw = spark.createDataFrame([(i % 7, *[None] * (len(EVENTS) - 1)) for i in range(9)], ", ".join(f"{f.name} {'string' if f.name == 'cart_value' else f.dataType.simpleString()}" for f in EVENTS))
    for _ in range(2):
        assert sorted(r.event_id for r in loads.load_events(warehouse, raw).collect()) == list(range(7))
    for plan in plans:
        assert plan.count("REPARTITION_BY_COL") == 1 and "SortMergeJoin" not in plan
        assert plan.index("LeftAnti") < plan.index("REPARTITION_BY_COL") < plan.index("LeftSemi")


def test_rows_are_dealt_out_before_copies_are_merged(spark):
    """Merging whole rows sorts them; where they are read, that would hold a whole file split in memory."""
    rows = spark.range(9).select(F.col("id").alias("event_id"), F.col("id").cast("string").alias("city"))
    plan = plan_text(first_per_key(rows, "event_id", copies=False))
    below = plan[plan.index("Exchange hashpartitioning(event_id"):]
    assert "Aggregate" in plan and "Aggregate" not in below and "Sort" not in below


def test_suggestions_are_merged_after_the_shuffle_by_buyer(spark):
    """Merging suggestions sorts them, and one task may make far more of them than it reads."""
    orders = spark.createDataFrame([("a", "r1"), ("a", "r2"), ("b", "r2")], "user_id string, restaurant_id string")
    plan = plan_text(recommend_restaurants(orders))
    first = plan.index("Exchange hashpartitioning(user_id")
    assert "Aggregate" in plan[:first] and "Union" in plan[first:].splitlines()[1]


def test_live_totals_are_counted_side_by_side(spark, monkeypatch, data_dir):
    """Writing the live result to one file must not put all counting into one task."""
    plans = []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *args, **more: (plans.append(plan_text(self._df)), write(self, *args, **more)))
    query = start_live_dashboard(spark, f"{data_dir}/sf0.001", fresh_dir(spark, "live"), fresh_dir(spark, "live-checkpoint"))
    query.processAllAvailable()
    query.stop()
    assert plans and all("Coalesce" not in plan and "Exchange" in plan for plan in plans)
