"""Randomised checks of the trickier algorithms against plain-Python brute force.

Inputs are small made-up event lists drawn by hypothesis: a few users, timestamps clustered so
that gaps near 30 minutes and bucket edges are common, some NULL users and foreign types.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plateflow.operators import activity, derive, funnel
from plateflow.schemas import FUNNEL_STEPS

BASE = dt.datetime(2024, 3, 30, 22, 0)
SCHEMA = "event_id long, user_id string, event_type string, event_timestamp timestamp_ntz"

offsets = st.one_of(st.integers(0, 3 * 24 * 3600),
                    st.sampled_from([0, 1799, 1800, 1801, 3599, 3600, 3601, 7200]))
event = st.tuples(st.sampled_from(["u1", "u2", "u3", None]),
                  st.sampled_from(list(FUNNEL_STEPS) + ["share_menu"]),
                  offsets)
events_strategy = st.lists(event, min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, drawn):
    rows = [(i + 1, user, kind, BASE + dt.timedelta(seconds=off)) for i, (user, kind, off) in enumerate(drawn)]
    return spark.createDataFrame(rows, SCHEMA), rows


def _visits(rows, gap=dt.timedelta(minutes=30)):
    out = {}
    by_user = {}
    for _, user, _, ts in rows:
        if user is not None:
            by_user.setdefault(user, []).append(ts)
    for user, stamps in by_user.items():
        stamps.sort()
        start = prev = stamps[0]
        count = 0
        for ts in stamps:
            if ts - prev > gap:
                out[(user, start)] = (prev, count)
                start, count = ts, 0
            count += 1
            prev = ts
        out[(user, start)] = (prev, count)
    return out


@SETTINGS
@given(drawn=events_strategy)
def test_inactivity_visits_match_brute_force(spark, drawn):
    df, rows = _frame(spark, drawn)
    expected = _visits(rows)
    for bucket in ("minute", "hour"):
        got = {(r.user_id, r.visit_start): (r.visit_end, r.event_count)
               for r in derive.sessions_by_inactivity_gap(df, bucket=bucket).collect()}
        assert got == expected


@SETTINGS
@given(drawn=events_strategy)
def test_rolling_active_users_match_brute_force(spark, drawn):
    df, rows = _frame(spark, drawn)
    days = {(user, ts.date()) for _, user, _, ts in rows if user is not None}
    dates = sorted({d for _, d in days})
    expected = {}
    for d in dates:
        dau = {u for u, x in days if x == d}
        wau = {u for u, x in days if d - dt.timedelta(days=6) <= x <= d}
        mau = {u for u, x in days if (x.year, x.month) == (d.year, d.month)}
        expected[d] = (len(dau), len(wau), len(mau))
    got = {r.activity_date: (r.DAU, r.WAU, r.MAU) for r in activity.rolling_active_users(df).collect()}
    assert got == expected


@SETTINGS
@given(drawn=events_strategy)
def test_funnel_reach_matches_brute_force(spark, drawn):
    df, rows = _frame(spark, drawn)
    reach = {}
    for _, user, kind, _ in rows:
        if user is not None and kind in FUNNEL_STEPS:
            reach.setdefault(kind, set()).add(user)
    got = {r.event_type: r.total_users for r in funnel.funnel(df).collect()}
    assert got == {k: len(v) for k, v in reach.items()}


SESSION_SCHEMA = ("event_id long, session_id string, event_type string, event_timestamp timestamp_ntz, "
                  "restaurant_id string, cart_value decimal(18,2)")
session_event = st.tuples(st.sampled_from(["s1", "s2", None]),
                          st.sampled_from(list(FUNNEL_STEPS)),
                          st.one_of(st.none(), offsets),
                          st.sampled_from([None, None, "R1", "R2"]),
                          st.sampled_from([None, None, 10, 25]))


def _session_frame(spark, drawn):
    from decimal import Decimal
    rows = [(i + 1, sid, kind, None if off is None else BASE + dt.timedelta(seconds=off), rest,
             None if cart is None else Decimal(cart))
            for i, (sid, kind, off, rest, cart) in enumerate(drawn)]
    return spark.createDataFrame(rows, SESSION_SCHEMA), rows


@SETTINGS
@given(drawn=st.lists(session_event, min_size=1, max_size=30))
def test_carried_context_matches_brute_force(spark, drawn):
    df, rows = _session_frame(spark, drawn)
    expected = {}
    placed = sorted((r for r in rows if r[1] is not None and r[3] is not None), key=lambda r: (r[3], r[0]))
    latest = {}
    for event_id, sid, _, _, rest, cart in placed:
        last = latest.setdefault(sid, [None, None])
        last[0] = rest if rest is not None else last[0]
        last[1] = cart if cart is not None else last[1]
        expected[event_id] = tuple(last)
    for event_id, sid, _, ts, rest, cart in rows:
        if sid is None or ts is None:
            expected[event_id] = (rest, cart)
    for bucket in ("minute", "hour"):
        got = {r.event_id: (r.restaurant_id, r.cart_value)
               for r in derive.carry_session_context(df, bucket=bucket).collect()}
        assert got == expected


@SETTINGS
@given(drawn=st.lists(session_event, min_size=1, max_size=30))
def test_step_transitions_match_brute_force(spark, drawn):
    df, rows = _session_frame(spark, drawn)
    by_session = {}
    for event_id, sid, kind, ts, _, _ in rows:
        if sid is not None and ts is not None:
            by_session.setdefault(sid, []).append((ts, event_id, FUNNEL_STEPS.index(kind)))
    pairs = {}
    for events in by_session.values():
        events.sort()
        for (t0, _, p0), (t1, _, p1) in zip(events, events[1:]):
            if p1 == p0 + 1:
                pairs.setdefault(p0, []).append((t1 - t0).total_seconds())
    expected = {(FUNNEL_STEPS[p], FUNNEL_STEPS[p + 1]): (len(v), max(v)) for p, v in pairs.items()}
    for bucket in ("minute", "hour"):
        got = {(r.from_step, r.to_step): (r.transitions, r.max_seconds)
               for r in funnel.step_transition_times(df, bucket=bucket).collect()}
        assert got == expected


@SETTINGS
@given(sessions=st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3", "u4"]), st.integers(1, 7)),
                         min_size=1, max_size=12))
def test_funnel_never_rises_on_prefix_sessions(spark, sessions):
    rows = []
    for s, (user, depth) in enumerate(sessions):
        for i in range(depth):
            rows.append((len(rows) + 1, user, FUNNEL_STEPS[i], BASE + dt.timedelta(hours=s, minutes=i)))
    reach = [r.total_users for r in funnel.funnel(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert reach == sorted(reach, reverse=True)
