"""Per-key work split into time buckets must not depend on the bucket size."""

from __future__ import annotations

import pytest

from plateflow.operators import derive, funnel
from plateflow.plans import expected_sql as sql
from plateflow.plans.tables import loaded_events
from tests.compare import assert_same_rows


@pytest.mark.parametrize("bucket", ["minute", "hour", "day"])
def test_carry_session_context_any_bucket(spark, data_dir, bucket):
    root = f"{data_dir}/odd"
    df = derive.carry_session_context(loaded_events(spark, root), bucket=bucket)
    assert_same_rows(df, root, sql.CARRY_SESSION_CONTEXT_SQL)


@pytest.mark.parametrize("bucket", ["minute", "hour", "day"])
def test_step_transition_times_any_bucket(spark, data_dir, bucket):
    root = f"{data_dir}/odd"
    df = funnel.step_transition_times(loaded_events(spark, root), bucket=bucket)
    assert_same_rows(df, root, sql.STEP_TRANSITION_TIMES_SQL)


@pytest.mark.parametrize("bucket", ["minute", "hour", "day"])
def test_inactivity_visits_any_bucket(spark, data_dir, bucket):
    root = f"{data_dir}/odd"
    df = derive.sessions_by_inactivity_gap(loaded_events(spark, root), bucket=bucket)
    assert_same_rows(df, root, sql.SESSIONS_BY_INACTIVITY_GAP_SQL)
