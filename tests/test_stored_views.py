"""Metric views that are kept with the database, against the reports of the same names."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from plateflow.operators import segments
from plateflow.plans import expected_sql as sql
from plateflow.plans import loads
from plateflow.plans.stored_views import METRIC_VIEWS, persist_metric_views
from plateflow.plans.tables import RAW_EVENTS
from plateflow.schemas import TABLES
from plateflow.sources.catalog import VIEWS, Warehouse
from plateflow.sources.parquet import read_table
from tests.compare import assert_same_rows

STATEMENTS = {"vw_funnel_analysis": sql.FUNNEL_SQL, "vw_dau_wau_mau": sql.ACTIVE_USERS_SQL, "vw_retention_analysis": sql.WEEKLY_RETENTION_SQL,
              "vw_cohort_analysis": sql.ORDER_COHORTS_SQL, "vw_cart_abandonment": sql.CART_ABANDONMENT_SQL}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_views_are_found_by_name_after_the_catalog_forgot_them(spark, data_dir, folder):
    root, place = f"{data_dir}/{folder}", tempfile.mkdtemp()
    first = Warehouse(spark, f"views_first_{folder.replace('.', '_')}", place)
    first.create_tables()
    for _ in range(2):
        persist_metric_views(first)  # the tables are still empty
    loads.load_all(first, root)
    for name in METRIC_VIEWS:
        spark.sql(f"DROP VIEW {first.name(name)}")
    for name in [*TABLES, VIEWS]:
        spark.sql(f"DROP TABLE {first.name(name)}")
    second = Warehouse(spark, f"views_second_{folder.replace('.', '_')}", place)
    second.create_tables()
    assert second.table(VIEWS).count() == 6
    view = lambda name: spark.sql(f"SELECT * FROM {second.name(name)}")
    for name, statement in STATEMENTS.items():
        assert_same_rows(view(name), root, statement)
    expected = segments.user_segmentation(second.table("users"), second.table("orders"), dt.date.today())
    found = view("vw_user_segmentation")
    assert found.columns == expected.columns and found.exceptAll(expected).count() == 0 == expected.exceptAll(found).count()


def test_views_see_rows_that_are_loaded_later(spark, data_dir):
    warehouse = loads.new_warehouse(spark, "later")
    persist_metric_views(warehouse)
    assert spark.table(warehouse.name("vw_funnel_analysis")).count() == 0
    loads.load_events(warehouse, read_table(spark, f"{data_dir}/sf0.001", RAW_EVENTS))
    assert spark.table(warehouse.name("vw_funnel_analysis")).count() == 7
