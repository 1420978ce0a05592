"""Load jobs: raw exports into the typed tables of the analytics database.

Each load applies the table's row rules, keeps one row per key (the first in file order for users,
any copy elsewhere, since repeats of a session, event or order id are identical) and appends only
keys the table does not hold. A rerun, or a restart after a stop part-way, therefore leaves the
table as a single complete load would. Segment rows take a detour through a headed CSV export read
back by column name, as the export files are consumed in production.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plateflow.operators.loading import (
    clean_cart_values,
    first_per_key,
    normalize_events,
    normalize_orders,
    normalize_sessions,
    normalize_users,
    rejected_values,
)
from plateflow.operators.quality import filled_values, table_row_counts
from plateflow.operators.segments import periodic_segments
from plateflow.schemas import SEGMENT_EXPORT_COLUMNS, TABLES, USER_SEGMENTS
from plateflow.session import fresh_dir
from plateflow.sources.catalog import Warehouse
from plateflow.sources.files import read_csv, write_csv
from plateflow.sources.jdbc import DERBY_DRIVER, READERS, count_rows, read_jdbc, write_jdbc
from plateflow.sources.parquet import FILE_ORDER, read_table
from plateflow.plans.tables import RAW_EVENTS, RAW_ORDERS, RAW_SESSIONS, RAW_USERS, loaded_orders

SEGMENT_START = "2024-01-01"

# Columns that exports deliver as text and the loads parse.
RAW_TEXT = {"cart_value", "is_first_order"}

# Rows per JDBC insert batch; events use smaller batches.
BATCH_SIZES = {"users": 500, "sessions": 500, "events": 200, "orders": 500, "user_segments": 500}


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """An empty analytics database in a new folder below the shared root."""
    name = f"plateflow_{purpose}_{uuid.uuid4().hex[:8]}"
    warehouse = Warehouse(spark, name, fresh_dir(spark, f"warehouse-{purpose}"))
    warehouse.create_tables()
    return warehouse


def load_users(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Append new users; among repeats of a user id the first row in file order wins."""
    rows = normalize_users(raw)
    order = FILE_ORDER if FILE_ORDER in rows.columns else None
    warehouse.append_new("users", first_per_key(rows, "user_id", order))
    return warehouse.table("users")


def load_sessions(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    warehouse.append_copies("sessions", normalize_sessions(raw))
    return warehouse.table("sessions")


def load_events(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Append new events. Ids grow with arrival, so only stored ids within the batch's span are read."""
    span = tuple(raw.agg(F.min("event_id"), F.max("event_id")).first())
    warehouse.append_copies("events", normalize_events(raw), span)
    return warehouse.table("events")


def load_orders(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    warehouse.append_copies("orders", normalize_orders(raw))
    return warehouse.table("orders")


def load_user_segments(warehouse: Warehouse, orders: DataFrame, export_dir: str,
                       start: str = SEGMENT_START) -> DataFrame:
    """Export periodic segment rows as a headed CSV and append the file to ``user_segments``.

    The file's column order differs from the table's; columns are bound by header name. The file
    carries the unrounded mean, which the load rounds to cents.
    """
    rows = periodic_segments(orders, start, exact_mean=True)
    write_csv(rows, export_dir, columns=SEGMENT_EXPORT_COLUMNS)
    warehouse.append("user_segments", read_csv(warehouse.spark, export_dir, USER_SEGMENTS))
    return warehouse.table("user_segments")


def load_csv(warehouse: Warehouse, table: str, path: str) -> DataFrame:
    """Load a headed CSV export, a file or a folder of them, under the same rules as the Parquet exports."""
    spark, (schema, _) = warehouse.spark, TABLES[table]
    if table == "user_segments":
        warehouse.append(table, read_csv(spark, path, schema))
        return warehouse.table(table)
    exported = T.StructType([T.StructField(f.name, T.StringType()) if f.name in RAW_TEXT else f for f in schema])
    load = {"users": load_users, "sessions": load_sessions, "events": load_events, "orders": load_orders}[table]
    return load(warehouse, read_csv(spark, path, exported, file_order=table == "users"))


def import_csv_exports(warehouse: Warehouse, exports: Mapping[str, str]) -> DataFrame:
    """Import headed CSV exports, given as table name and path, and report how well each stored column is filled.

    Keyed tables take only rows with a new key, so importing the same files again changes none of them;
    ``user_segments`` has no key and takes every row again. A ``warehouse`` with a location outlives the
    process: a later one opens it by creating its tables over the same location.
    """
    for table, path in exports.items():
        load_csv(warehouse, table, path)
    return filled_values({name: warehouse.table(name) for name in TABLES}).drop("ordinal")


def load_all(warehouse: Warehouse, root: str) -> Warehouse:
    """Load the four raw exports and the derived segment rows into ``warehouse``."""
    spark = warehouse.spark
    load_users(warehouse, read_table(spark, root, RAW_USERS, file_order=True))
    load_sessions(warehouse, read_table(spark, root, RAW_SESSIONS))
    load_events(warehouse, read_table(spark, root, RAW_EVENTS))
    load_orders(warehouse, read_table(spark, root, RAW_ORDERS))
    load_user_segments(warehouse, warehouse.table("orders"), fresh_dir(spark, "segment-export"))
    return warehouse


# Jobs taking (spark, root): each loads into a new database and returns the resulting table.


def load_users_job(spark: SparkSession, root: str) -> DataFrame:
    return load_users(new_warehouse(spark, "users"), read_table(spark, root, RAW_USERS, file_order=True))


def load_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return load_sessions(new_warehouse(spark, "sessions"), read_table(spark, root, RAW_SESSIONS))


def load_events_job(spark: SparkSession, root: str) -> DataFrame:
    return load_events(new_warehouse(spark, "events"), read_table(spark, root, RAW_EVENTS))


def load_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return load_orders(new_warehouse(spark, "orders"), read_table(spark, root, RAW_ORDERS))


def load_user_segments_job(spark: SparkSession, root: str) -> DataFrame:
    warehouse = new_warehouse(spark, "segments")
    return load_user_segments(warehouse, loaded_orders(spark, root), fresh_dir(spark, "segment-export"))


def clean_event_cart_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Write a cleaned copy of the raw events to a new folder and return it; the source is untouched."""
    target = fresh_dir(spark, "clean-events")
    clean_cart_values(read_table(spark, root, RAW_EVENTS)).write.parquet(target)
    return spark.read.parquet(target)


def quarantine_rejected_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw values that loading discards to a table of their own and return it; the source is untouched."""
    target = fresh_dir(spark, "rejected-values")
    rejected_values(read_table(spark, root, RAW_USERS, file_order=True), read_table(spark, root, RAW_EVENTS),
                    read_table(spark, root, RAW_ORDERS)).write.parquet(target)
    return spark.read.parquet(target)


def create_analytics_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Create the database and tables, load them, and report the tables' columns."""
    warehouse = load_all(new_warehouse(spark, "create"), root)
    warehouse.create_tables()
    return warehouse.columns()


def table_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every table once into an empty database and count each table's rows."""
    warehouse = load_all(new_warehouse(spark, "audit"), root)
    return table_row_counts(warehouse.row_counts())


def export_tables_jdbc(warehouse: Warehouse, url: str, driver: str | None = None) -> DataFrame:
    """Copy every loaded table into the JDBC target and return the target's row counts."""
    for name, (_, key) in TABLES.items():
        write_jdbc(warehouse.table(name), url, name, key=key, batch_size=BATCH_SIZES[name],
                   driver=driver)
    counts = [count_rows(warehouse.spark, url, name, driver).select(F.lit(name).alias("table_name"), "row_count")
              for name in TABLES]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def import_database(warehouse: Warehouse, url: str, driver: str | None = None, readers: int = READERS) -> DataFrame:
    """Copy all five tables of a relational database into the stored tables, and report how well each column is filled.

    Every table is read in ranges of its key (segments: of their month) side by side. The stored tables then hold
    exactly the database's rows, so a second run changes nothing.
    """
    for name, (_, key) in TABLES.items():
        warehouse.replace(name, read_jdbc(warehouse.spark, url, name, driver, split_by=key or "segment_month", readers=readers))
    return filled_values({name: warehouse.table(name) for name in TABLES}).drop("ordinal")


def import_database_job(spark: SparkSession, root: str) -> DataFrame:
    """Export to a database private to this process, as ``export_tables_jdbc_job`` does, and import it into new stored tables."""
    url = f"jdbc:derby:memory:plateflow_{uuid.uuid4().hex[:8]};create=true"
    export_tables_jdbc(load_all(new_warehouse(spark, "export"), root), url, DERBY_DRIVER)
    return import_database(new_warehouse(spark, "import"), url, DERBY_DRIVER)


def export_tables_jdbc_job(spark: SparkSession, root: str) -> DataFrame:
    """Load, then export to an in-memory Derby database private to this process.

    On a cluster, pass a shared database URL to ``export_tables_jdbc`` instead: an in-memory
    database exists only inside one JVM.
    """
    warehouse = load_all(new_warehouse(spark, "export"), root)
    url = f"jdbc:derby:memory:plateflow_{uuid.uuid4().hex[:8]};create=true"
    return export_tables_jdbc(warehouse, url, DERBY_DRIVER)
