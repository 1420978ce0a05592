"""The live dashboard over files that arrive before, during and after a run."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
import pytest

from plateflow.plans import expected_sql as sql
from plateflow.streaming.dashboard import live_dashboard, start_live_dashboard
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_files_that_arrive_during_the_run_and_after_a_restart_count_once(spark, data_dir, folder):
    source, landing, outputs = f"{data_dir}/{folder}", tempfile.mkdtemp(), tempfile.mkdtemp()
    tables = {name: pq.read_table(f"{source}/{name}.parquet") for name in ("app_events", "food_orders")}

    def arrive(part: int) -> None:
        for name, table in tables.items():
            size = table.num_rows // 3 + 1
            # Every file but the first repeats the last rows of the one before: a made-up redelivery.
            start = max(0, part * size - 40)
            pq.write_table(table.slice(start, (part + 1) * size - start), f"{landing}/{name}_{part}.parquet")

    start = lambda: start_live_dashboard(spark, landing, f"{outputs}/result", f"{outputs}/checkpoint", every="1 second")
    total = lambda: {r.metric: r.n for r in live_dashboard(spark, f"{outputs}/result").groupBy("metric").agg({"value": "sum"}).toDF("metric", "n").collect()}
    arrive(0)
    query = start()
    query.processAllAvailable()
    first = total()
    arrive(1)
    query.processAllAvailable()
    assert query.isActive and total()["orders"] > first["orders"] and total()["active_users"] > first["active_users"]
    query.stop()
    arrive(2)
    query = start()
    query.processAllAvailable()
    query.stop()
    assert_same_rows(live_dashboard(spark, f"{outputs}/result"), source, sql.LIVE_DASHBOARD_SQL)
