"""A stored table of daily headline figures that follows the stored tables.

A refresh looks only at files that were appended since the last one, finds the dates of their rows, and
computes those dates anew from the stored tables. Late rows therefore correct earlier days, and all other
days keep their rows. Which files are counted is written down last: a refresh that stopped part-way is
simply done again, with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.operators.daily import daily_metrics
from plateflow.schemas import DAILY_METRICS
from plateflow.sources.catalog import Warehouse

METRICS, COUNTED = "daily_metrics", "daily_metrics_files"

# The column that dates a table's rows.
DATED_BY = {"users": "signup_date", "sessions": "session_date", "events": "event_timestamp", "orders": "order_date"}


def stored_daily_metrics(warehouse: Warehouse) -> DataFrame:
    """The stored figures, one row per date."""
    return warehouse.table(METRICS).select("metric_date", *[c for c in DAILY_METRICS.names if c != "metric_date"])


def _on(column: str, dates: list) -> Column:
    """Rows of the given dates. The range lets Parquet skip files and row groups without reading them."""
    low, high = F.lit(min(dates)), F.date_add(F.lit(max(dates)), 1)
    within = (F.col(column) >= low.cast("timestamp_ntz")) & (F.col(column) < high.cast("timestamp_ntz")) if column == "event_timestamp" else \
        F.col(column).between(min(dates), max(dates))
    return within & F.to_date(column).isin(dates)


def refresh_daily_metrics(warehouse: Warehouse) -> DataFrame:
    """Bring the daily figures up to date with the stored tables, and return them."""
    spark = warehouse.spark
    warehouse.create_table(METRICS, DAILY_METRICS, partitioned_by="metric_date")
    warehouse.create_table(COUNTED, "path string")
    counted = {row.path for row in warehouse.table(COUNTED).collect()}
    new = {name: sorted(set(warehouse.table(name).inputFiles()) - counted) for name in DATED_BY}
    dated = [spark.read.schema(warehouse.table(name).schema).parquet(*files).select(F.to_date(DATED_BY[name]).alias("day"))
             for name, files in new.items() if files]
    dates = sorted({row.day for part in dated for row in part.filter("day IS NOT NULL").distinct().collect()})
    if dates:
        tables = [warehouse.table(name).filter(_on(column, dates)) for name, column in DATED_BY.items()]
        daily_metrics(*tables).repartition(1).write.insertInto(warehouse.name(METRICS), overwrite=True)
    if any(new.values()):
        files = [(path,) for some in new.values() for path in some]
        spark.createDataFrame(files, "path string").coalesce(1).write.insertInto(warehouse.name(COUNTED))
    return stored_daily_metrics(warehouse)
