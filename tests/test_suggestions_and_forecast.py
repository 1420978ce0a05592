"""Suggested restaurants against a plain search, and order forecasts. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from plateflow.operators import forecast, suggestions
from plateflow.plans import jobs
from tests.compare import duckdb_rows

CUTOFF = dt.date(2024, 5, 31)


def by_hand(orders: list[tuple], count: int = 5) -> list[tuple]:
    known: dict[str, set] = {}
    buyers: dict[str, set] = {}
    for user, place in orders:
        if user and place:
            known.setdefault(user, set()).add(place)
            buyers.setdefault(place, set()).add(user)
    found = []
    for user, mine in known.items():
        best = []
        for other in buyers.keys() - mine:
            alike = [(-len(buyers[a] & buyers[other]) / len(buyers[a] | buyers[other]), a) for a in mine if buyers[a] & buyers[other]]
            if alike:
                best.append((min(alike)[0], other, min(alike)[1]))
        found += [(user, i, other, because, -v) for i, (v, other, because) in enumerate(sorted(best)[:count], 1)]
    return sorted(found)


@pytest.mark.parametrize("seed", range(3))
def test_suggestions_equal_a_plain_search(spark, monkeypatch, seed):
    monkeypatch.setattr(suggestions, "BLOCK", 3)  # so that ordinary buyers are cut into blocks
    draw = random.Random(seed)
    orders = [(draw.choice([None, *"abcdefghij"]), draw.choice([None, *(f"r{int(20 * draw.random() ** 2)}" for _ in range(3))])) for _ in range(70)]
    orders += [("all", f"r{i}") for i in range(18)] + [("alone", "nowhere else")]
    got = suggestions.recommend_restaurants(spark.createDataFrame(orders, "user_id string, restaurant_id string"))
    assert sorted(tuple(r) for r in got.collect()) == by_hand(orders)


def test_forecast_continues_a_line_and_shares_it_out(spark):
    # 1 order on the first of 4 days, then 2, 3 and 4: the line goes on with 5 and 6. Old orders of "c" do not count.
    days = [CUTOFF - dt.timedelta(3 - i) for i in range(4) for _ in range(i + 1)]
    orders = [("a" if i % 2 else None, d) for i, d in enumerate(days)] + [("c", dt.date(2024, 1, 1)), ("later", dt.date(2024, 6, 1)), ("a", None)]
    got = forecast.forecast_city_orders(spark.createDataFrame(orders, "city string, order_date date"), CUTOFF, days=2, history=4).collect()
    assert {(r[0], r[1].day): round(r[2], 9) for r in got} == {("a", 1): 2.5, ("a", 2): 3.0, (None, 1): 2.5, (None, 2): 3.0, ("c", 1): 0.0, ("c", 2): 0.0}


def test_forecast_never_falls_below_zero_nor_fails_without_recent_orders(spark):
    falling = [("a", CUTOFF - dt.timedelta(40))] * 50
    frame = lambda rows: spark.createDataFrame(rows, "city string, order_date date")
    assert {r[2] for r in forecast.forecast_city_orders(frame(falling), CUTOFF).collect()} == {0.0}
    assert [r[2] for r in forecast.forecast_city_orders(frame([("a", dt.date(2020, 1, 1))]), CUTOFF).collect()] == [0.0] * 30
    assert forecast.forecast_city_orders(frame([]), CUTOFF).count() == 0


def test_forecast_beats_the_recent_mean(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    orders = """SELECT DISTINCT order_id, coalesce(nullif(lower(trim(city)), ''), '-') AS city, order_date FROM food_orders"""
    _, counts = duckdb_rows(root, f"SELECT city, order_date, count(*) FROM ({orders}) GROUP BY 1, 2")
    actual = {(c, d): n for c, d, n in counts}
    got = {(r[0] or "-", r[1]): r[2] for r in jobs.forecast_city_orders_report(spark, root).collect()}
    mean = {c: sum(actual.get((c, CUTOFF - dt.timedelta(i)), 0) for i in range(28)) / 28 for c, _ in got}
    error = sum(abs(v - actual.get(k, 0)) for k, v in got.items())
    assert error <= 0.9 * sum(abs(mean[c] - actual.get((c, d), 0)) for c, d in got)
