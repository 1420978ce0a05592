"""Profile versions across exports, and users erased from stored tables. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from plateflow.operators.profiles import new_versions
from plateflow.plans import erasure, loads
from plateflow.plans.profiles import profile_history, record_profiles
from plateflow.schemas import EVENTS, ORDERS, SESSIONS, USER_SEGMENTS, USERS
from plateflow.sources.parquet import FILE_ORDER

PLACED = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in USERS) + f", {FILE_ORDER} struct<file:string,row:bigint>"


def export(spark, users: list[tuple], start: int = 0):
    """A raw export of (user, city) rows whose file order begins at ``start``."""
    return spark.createDataFrame([(u, dt.date(2024, 1, 1), city, None, "ads", None, ("f", start + i)) for i, (u, city) in enumerate(users)], PLACED)


def versions(df) -> list[tuple]:
    return sorted((r.user_id, r.version, r.city, r.is_current) for r in df.collect())


def by_hand(users: list[tuple]) -> list[tuple]:
    seen: dict[str, list] = {}
    for user, city in users:
        city = (city or "").strip().lower() or None
        if user is not None and (user not in seen or seen[user][-1] != city):
            seen.setdefault(user, []).append(city)
    return sorted((u, i, c, i == len(some)) for u, some in seen.items() for i, c in enumerate(some, 1))


def test_history_keeps_each_change_and_no_other_row(spark):
    warehouse = loads.new_warehouse(spark, "profiles_a")
    rows = [("a", "Delhi"), ("b", None), ("a", " delhi\t"), ("a", "Pune"), ("b", ""), ("a", "delhi"), (None, "x")]
    assert versions(record_profiles(warehouse, export(spark, rows), 1)) == [
        ("a", 1, "delhi", False), ("a", 2, "pune", False), ("a", 3, "delhi", True), ("b", 1, None, True)]


def test_split_and_repeated_deliveries_give_the_same_history(spark):
    draw = random.Random(7)
    rows = [(draw.choice("aaaabcd"), draw.choice(["x", "X ", "y", None])) for _ in range(90)]
    warehouse = loads.new_warehouse(spark, "profiles_b")
    for number, start in ((1, 0), (2, 30), (2, 30), (3, 60), (1, 0), (3, 60)):
        record_profiles(warehouse, export(spark, rows[start:start + 30], start), number)
    assert versions(profile_history(warehouse)) == by_hand(rows)


@pytest.mark.parametrize("block", [1, 2, 7, 1000])
def test_versions_do_not_depend_on_the_block_size(spark, block):
    draw = random.Random(block)
    rows = [(draw.choice("aab"), draw.choice(["x", "y", None])) for _ in range(60)]
    none = spark.createDataFrame([], "user_id string, version int, signup_date date, city string, device_type string, channel string, age_bucket string")
    found = new_versions(export(spark, rows), none, block).collect()
    assert sorted((r.user_id, r.version, r.city) for r in found) == [v[:3] for v in by_hand(rows)]


def filled(spark, purpose: str):
    """Stored tables with a user to erase, rows without a user, and a session that two users share."""
    warehouse = loads.new_warehouse(spark, purpose)
    row = lambda schema, **known: tuple(known.get(f.name) for f in schema)
    event = lambda i, user, session: row(EVENTS, event_id=i, user_id=user, session_id=session)
    tables = {
        "users": (USERS, [row(USERS, user_id=u) for u in ("gone", "kept")]),
        "sessions": (SESSIONS, [row(SESSIONS, session_id=s, user_id=u) for s, u in (("s1", "gone"), ("s2", None), ("s3", None), ("s4", "kept"))]),
        "events": (EVENTS, [event(1, "gone", "s1"), event(2, None, "s1"), event(3, "kept", "s1"), event(4, None, "s2"), event(5, None, None),
                            event(6, "gone", None), event(7, None, "s3")]),
        "orders": (ORDERS, [row(ORDERS, order_id="o1", user_id="gone", session_id="s2"), row(ORDERS, order_id="o2", session_id="s1")]),
        "user_segments": (USER_SEGMENTS, [row(USER_SEGMENTS, user_id="gone")] * 2 + [row(USER_SEGMENTS, user_id="kept")] * 2),
    }
    for name, (schema, rows) in tables.items():
        warehouse.append(name, spark.createDataFrame(rows, schema))
    return warehouse


def stored(warehouse) -> dict[str, list]:
    keys = {"users": "user_id", "sessions": "session_id", "events": "event_id", "orders": "order_id", "user_segments": "user_id"}
    return {name: sorted(r[0] for r in warehouse.table(name).select(key).collect()) for name, key in keys.items()}


LEFT = {"users": ["kept"], "sessions": ["s3", "s4"], "events": [3, 5, 7], "orders": ["o2"], "user_segments": ["kept"] * 2}


def test_erasing_takes_nameless_rows_of_their_sessions_along(spark):
    warehouse = filled(spark, "erase_a")
    report = lambda ids: [tuple(r) for r in erasure.erase_users(warehouse, ids).collect()]
    assert report(["nobody", None]) == [("users", 0, 2), ("sessions", 0, 4), ("events", 0, 7), ("orders", 0, 2), ("user_segments", 0, 4)]
    assert report(["gone"]) == [("users", 1, 1), ("sessions", 2, 2), ("events", 4, 3), ("orders", 1, 1), ("user_segments", 2, 2)]
    assert stored(warehouse) == LEFT
    assert [r[1] for r in report(["gone"])] == [0] * 5 and stored(warehouse) == LEFT


@pytest.mark.parametrize("stop_at", ["users", "events", "user_segments"])
def test_an_erasure_that_stopped_is_completed(spark, monkeypatch, stop_at):
    warehouse = filled(spark, f"erase_{stop_at}")
    replace = type(warehouse).replace

    def stops(self, table, rows):
        if table == stop_at:
            replace(self, table, rows.limit(0))  # a table that was emptied, but not filled again
            raise RuntimeError("stopped")
        replace(self, table, rows)

    with monkeypatch.context() as patch:
        patch.setattr(type(warehouse), "replace", stops)
        with pytest.raises(RuntimeError):
            erasure.erase_users(warehouse, ["gone"])
    erasure.erase_users(warehouse, ["gone"])
    assert stored(warehouse) == LEFT
