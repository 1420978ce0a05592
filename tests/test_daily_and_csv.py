"""Daily figures that follow deliveries, and CSV exports with every kind of value. All rows are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import os
import random
import subprocess
import sys
import tempfile
from decimal import Decimal

import pytest

from plateflow.operators.loading import rejected_values
from plateflow.plans import loads
from plateflow.plans.daily import refresh_daily_metrics, stored_daily_metrics
from plateflow.schemas import EVENTS, ORDERS, SESSIONS, USERS
from plateflow.sources.parquet import FILE_ORDER

DAY = dt.date(2024, 3, 1)
RAW_EVENT_COLUMNS = ", ".join(f"{f.name} {'string' if f.name == 'cart_value' else f.dataType.simpleString()}" for f in EVENTS)
RAW_ORDER_COLUMNS = ", ".join(f"{f.name} {'string' if f.name == 'is_first_order' else f.dataType.simpleString()}" for f in ORDERS)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(n)


def made_up(n: int = 300) -> dict[str, list]:
    """Rows in arrival order, with late ones, repeats and missing dates."""
    draw = random.Random(4)
    when = lambda: draw.choice([None, *map(day, range(12))])
    users = [(f"u{i}", when(), "x", None, None, None) for i in range(40)]
    sessions = [(f"s{i}", "u1", dt.datetime(2024, 3, 1), None, when()) for i in range(n)]
    events = [(i, "s", draw.choice([None, "u1", "u2", "u3", "stranger"]), "search", draw.choice([None, dt.datetime(2024, 3, draw.randint(1, 12), 23, 59, 59, 999999)]),
               None, None, None, None, None) for i in range(n)]
    orders = [(f"o{i}", "u1", "s", when(), dt.datetime(2024, 3, 1), draw.choice([None, Decimal("1.25"), Decimal("100")]), None, None, None, None) for i in range(n // 4)]
    return {name: rows + draw.choices(rows, k=9) for name, rows in (("users", users), ("sessions", sessions), ("events", events), ("orders", orders))}


def expected_figures(rows: dict[str, list]) -> list[tuple]:
    rows = {name: list(dict.fromkeys(some)) for name, some in rows.items()}
    figures = []
    for d in map(day, range(12)):
        values = [o[5] for o in rows["orders"] if o[3] == d]
        row = (sum(u[1] == d for u in rows["users"]), sum(s[4] == d for s in rows["sessions"]),
               len({e[2] for e in rows["events"] if e[2] and e[4] and e[4].date() == d}), len(values))
        if any(row):
            known = [v for v in values if v is not None]
            figures.append((d, *row, sum(known) if known else None))
    return figures


def deliver(warehouse, spark, rows: dict[str, list], part: int, parts: int) -> None:
    for name, load, columns in (("users", loads.load_users, USERS), ("sessions", loads.load_sessions, SESSIONS), ("events", loads.load_events, RAW_EVENT_COLUMNS),
                                ("orders", loads.load_orders, RAW_ORDER_COLUMNS)):
        some = rows[name][len(rows[name]) * part // parts:len(rows[name]) * (part + 1) // parts]
        load(warehouse, spark.createDataFrame(some, columns).coalesce(1))


@pytest.mark.parametrize("parts", [1, 4])
def test_any_split_into_deliveries_gives_the_same_figures(spark, parts):
    rows, warehouse = made_up(), loads.new_warehouse(spark, "daily")
    for part in range(parts):
        deliver(warehouse, spark, rows, part, parts)
        refresh_daily_metrics(warehouse)
    figures = lambda: sorted(tuple(r) for r in stored_daily_metrics(warehouse).collect())
    assert figures() == expected_figures(rows)
    files = sorted(warehouse.table("daily_metrics").inputFiles())
    refresh_daily_metrics(warehouse)
    deliver(warehouse, spark, rows, 0, 1)  # everything again: nothing is new
    refresh_daily_metrics(warehouse)
    assert figures() == expected_figures(rows) and sorted(warehouse.table("daily_metrics").inputFiles()) == files


def test_a_refresh_touches_only_dates_of_new_rows_and_can_be_repeated(spark):
    rows, warehouse = made_up(), loads.new_warehouse(spark, "daily")
    deliver(warehouse, spark, rows, 0, 1)
    refresh_daily_metrics(warehouse)
    files = set(warehouse.table("daily_metrics").inputFiles())
    loads.load_sessions(warehouse, spark.createDataFrame([("late", "u1", dt.datetime(2024, 3, 1), None, day(2))], SESSIONS))
    counted = warehouse.table("daily_metrics_files").count()
    refresh_daily_metrics(warehouse)
    changed = set(warehouse.table("daily_metrics").inputFiles()) - files
    assert {path.split("metric_date=")[1][:10] for path in changed} == {"2024-03-03"}
    assert warehouse.table("daily_metrics_files").count() > counted
    rows["sessions"].append(("late", "u1", dt.datetime(2024, 3, 1), None, day(2)))
    assert sorted(tuple(r) for r in stored_daily_metrics(warehouse).collect()) == expected_figures(rows)


def test_daily_figures_of_an_empty_database(spark):
    assert refresh_daily_metrics(loads.new_warehouse(spark, "daily")).count() == 0


VALUES = ['say "hi", you', '"', '""', ",", " outer spaces ", "two\nlines", "two\r\nlines", "back\\slash\\", "é 東京 😀", "tab\t", "'", "#no comment", "a;b", "\\"]


LATER_PROCESS = """
import sys
from plateflow.plans.loads import import_csv_exports
from plateflow.session import build_session
from plateflow.sources.catalog import Warehouse
spark = build_session("local[2]", shuffle_partitions=2)
warehouse = Warehouse(spark, "opened", sys.argv[1])
warehouse.create_tables()
before = warehouse.table("users").count()
report = {(r.table_name, r.column_name): (r.stored_rows, r.filled_values) for r in import_csv_exports(warehouse, {"users": sys.argv[2], "user_segments": sys.argv[3]}).collect()}
print("RESULT", before, *report["users", "city"], *report["user_segments", "user_id"])
"""


def test_a_later_process_opens_the_database_and_adds_no_keyed_row(spark):
    folder = tempfile.mkdtemp()
    files = {"users": "city,user_id,signup_date\n\" Delhi\t\",u1,2024-01-01\n,u2,not a date\nPune,,2024-01-01\nAgra,u1,2024-01-02\n", "user_segments": "segment,user_id\nA,u1\nB,\n"}
    for name, text in files.items():
        with open(f"{folder}/{name}.csv", "w") as file:
            file.write(text)
    warehouse = loads.Warehouse(spark, "kept_for_later", f"{folder}/database")
    warehouse.create_tables()
    report = loads.import_csv_exports(warehouse, {name: f"{folder}/{name}.csv" for name in files})
    counts = {(r.table_name, r.column_name): (r.stored_rows, r.filled_values) for r in report.collect()}
    assert counts["users", "city"] == (2, 1) and counts["users", "signup_date"] == (2, 1) and counts["user_segments", "user_id"] == (2, 1)
    assert counts["events", "cart_value"] == (0, 0) and len(counts) == 37
    assert {r.user_id: r.city for r in warehouse.table("users").collect()} == {"u1": "delhi", "u2": None}
    done = subprocess.run([sys.executable, "-c", LATER_PROCESS, f"{folder}/database", f"{folder}/users.csv", f"{folder}/user_segments.csv"], capture_output=True, text=True,
                          timeout=200, env={**os.environ, "PYTHONPATH": os.pathsep.join(p for p in sys.path if p)}, cwd=folder)
    assert "RESULT 2 2 1 4 2" in done.stdout, done.stderr[-2000:]


def test_rejected_values_name_their_reason(spark):
    users = spark.createDataFrame([("u1", DAY, "Delhi", None, "a", "18-24", 0), ("u1", DAY, " delhi\t", "ios", None, "18-24", 1), ("u1", day(1), "Pune", None, "a", "18-24", 2),
                                   ("u1", day(1), "Pune", None, "a", "18-24", 3), ("u2", None, None, None, None, None, 4), (None, DAY, "x", None, None, None, 5)],
                                  "user_id string, signup_date date, city string, device_type string, channel string, age_bucket string, at long")
    users = users.withColumnRenamed("at", FILE_ORDER)
    event = lambda key, value: (key, "s", "u", "add_to_cart", None, None, None, value, None, None)
    events = spark.createDataFrame([event(1, "12.5"), event(2, ""), event(3, "1,200"), event(3, "1,200"), event(4, None), event(5, "\t7 ")], RAW_EVENT_COLUMNS)
    order = lambda key, flag: (key, "u", "s", DAY, None, None, None, None, None, flag)
    orders = spark.createDataFrame([order("o1", " TRUE\n"), order("o2", "yes"), order("o3", None)], RAW_ORDER_COLUMNS)
    assert {tuple(r) for r in rejected_values(users, events, orders).collect()} == {
        ("app_users", "u1", "device_type", "ios", "conflict"), ("app_users", "u1", "channel", None, "conflict"),
        ("app_users", "u1", "signup_date", "2024-03-02", "conflict"), ("app_users", "u1", "city", "Pune", "conflict"),
        ("app_events", "2", "cart_value", "", "unreadable"), ("app_events", "3", "cart_value", "1,200", "unreadable"),
        ("food_orders", "o2", "is_first_order", "yes", "unreadable")}
