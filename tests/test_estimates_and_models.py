"""Approximate metrics against exact answers, and the churn and clustering models on held-out data."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from plateflow.plans import jobs
from plateflow.plans.tables import loaded_events, loaded_orders, loaded_users


def _within(estimate, exact, rel):
    return abs(estimate - exact) <= rel * exact


def _check_share(pairs, share_ok=0.95):
    close = sum(_within(e, x, 0.05) for e, x in pairs)
    assert close >= share_ok * len(pairs), f"{close} of {len(pairs)} within 5%"
    assert all(_within(e, x, 0.10) for e, x in pairs)


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_approx_daily_and_rolling_active_users(spark, root):
    exact = {r.activity_date: r for r in jobs.rolling_active_users_report(spark, root).collect()}
    daily = {r.activity_date: r.dau_estimate for r in jobs.approx_daily_active_users_report(spark, root).collect()}
    assert set(daily) == set(exact)
    _check_share([(daily[d], exact[d].DAU) for d in exact])
    rolling = {r.activity_date: r for r in jobs.approx_rolling_active_users_report(spark, root).collect()}
    assert set(rolling) == set(exact)
    for field, column in (("dau_estimate", "DAU"), ("wau_estimate", "WAU"), ("mau_estimate", "MAU")):
        _check_share([(getattr(rolling[d], field), getattr(exact[d], column)) for d in exact])


def test_approx_funnel(spark, root):
    exact = {r.event_type: r for r in jobs.funnel_report(spark, root).collect()}
    approx = {r.event_type: r for r in jobs.approx_funnel_report(spark, root).collect()}
    assert set(approx) == set(exact)
    for step, row in approx.items():
        assert _within(row.users_estimate, exact[step].total_users, 0.05)
        assert _within(row.conversion_estimate_pct, exact[step].conversion_rate_pct, 0.10)


def test_approx_order_value_quantiles(spark, root):
    values = sorted(float(r.order_value) for r in loaded_orders(spark, root)
                    .filter(F.col("order_value").isNotNull()).select("order_value").collect())
    n = len(values)
    got = [(r.quantile, float(r.value)) for r in jobs.approx_order_value_quantiles_report(spark, root).collect()]
    assert [q for q, _ in got] == [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    assert [v for _, v in got] == sorted(v for _, v in got)
    for q, v in got:
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approx_top_restaurants(spark, root):
    carts = (loaded_events(spark, root).filter((F.col("event_type") == "add_to_cart")
                                               & F.col("restaurant_id").isNotNull()))
    exact = {r.restaurant_id: r["count"] for r in carts.groupBy("restaurant_id").count().collect()}
    m = sum(exact.values())
    got = {r.restaurant_id: r.carts_estimate for r in jobs.approx_top_restaurants_report(spark, root).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * m} <= set(got)
    assert all(exact[k] >= 0.005 * m for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * m for k in got)


def _auc(scores, labels):
    pairs = sorted(zip(scores, labels))
    positives = sum(labels)
    negatives = len(labels) - positives
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        average_rank = (i + j + 1) / 2
        rank_sum += average_rank * sum(label for _, label in pairs[i:j])
        i = j
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_churn_propensity_ranks_future_churners(spark, root):
    cutoff = dt.date(2024, 4, 30)
    scores = {r.user_id: r.churn_probability for r in jobs.churn_propensity_report(spark, root).collect()}
    orders = loaded_orders(spark, root)
    users = {r.user_id for r in loaded_users(spark, root).select("user_id").collect()}
    population = {r.user_id for r in orders.filter(F.col("order_date") <= cutoff).select("user_id").distinct().collect()
                  if r.user_id in users}
    assert set(scores) == population
    assert all(0.0 <= p <= 1.0 for p in scores.values())
    later = {r.user_id for r in orders.filter((F.col("order_date") > cutoff)
                                              & (F.col("order_date") <= cutoff + dt.timedelta(days=60)))
             .select("user_id").distinct().collect()}
    ids = sorted(scores)
    assert _auc([scores[u] for u in ids], [0 if u in later else 1 for u in ids]) >= 0.70


def test_rfm_clusters_label_every_buyer_once(spark, root):
    clusters = jobs.rfm_clusters_report(spark, root).collect()
    scores = jobs.rfm_scores_report(spark, root)
    assert len(clusters) == scores.count() == len({r.user_id for r in clusters})
    assert {r.cluster for r in clusters} <= set(range(4))
    spend = {}
    for r in clusters:
        spend.setdefault(r.cluster, []).append(float(r.monetary))
    means = [sum(v) / len(v) for _, v in sorted(spend.items())]
    assert means[0] == min(means)


def test_rfm_scores_are_equal_fifths(spark, root):
    scores = jobs.rfm_scores_report(spark, root).collect()
    n = len(scores)
    for field in ("r_score", "f_score", "m_score"):
        counts = [sum(1 for r in scores if getattr(r, field) == s) for s in range(1, 6)]
        assert sum(counts) == n and max(counts) - min(counts) <= 1
