"""Erasing users from every stored table.

What stays of each table is written beside the tables first, and noted in a table of its own once all of it is there.
Only then are the tables replaced. A run that stops before the note has changed nothing; after it, the next run starts
by replacing the tables again from the same copy. Let no load run between a stop and that next run.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.plans.loads import load_all, new_warehouse
from plateflow.schemas import TABLES
from plateflow.session import fresh_dir
from plateflow.sources.catalog import Warehouse

ERASURES = "erasures"

# Internal accounts whose activity is no customer's.
TEST_ACCOUNTS = ["U000000001"]


def without_users(tables: Mapping[str, DataFrame], user_ids: Iterable[str]) -> dict[str, DataFrame]:
    """The tables without any row of the given users.

    Rows of sessions and events without a user go as well if their session stands beside one of the users in
    sessions, events or orders. Only these few rows are joined; all others are filtered where they are read.
    """
    ids = sorted({u for u in user_ids if u is not None})
    theirs = F.col("user_id").isin(ids)
    sessions = None
    for name in ("sessions", "events", "orders"):
        found = tables[name].filter(theirs & F.col("session_id").isNotNull()).select("session_id")
        sessions = found if sessions is None else sessions.union(found)
    sessions = sessions.distinct()
    left = {}
    for name, rows in tables.items():
        left[name] = rows.filter(F.col("user_id").isNotNull() & ~theirs)
        nameless = rows.filter("user_id IS NULL")
        left[name] = left[name].unionByName(nameless.join(sessions, "session_id", "left_anti").select(*rows.columns) if name in ("sessions", "events") else nameless)
    return left


def _finish(warehouse: Warehouse, folder: str) -> None:
    """Replace the tables by what was kept of them, and note that it is done."""
    for name in TABLES:
        kept = f"{folder}/{name}"
        warehouse.replace(name, warehouse.spark.read.schema(TABLES[name][0]).parquet(kept))
    _note(warehouse, folder, True)


def _note(warehouse: Warehouse, folder: str, done: bool) -> None:
    row = warehouse.spark.createDataFrame([(folder, done)], "folder string, done boolean")
    row.coalesce(1).write.insertInto(warehouse.name(ERASURES))


def erase_users(warehouse: Warehouse, user_ids: Iterable[str]) -> DataFrame:
    """Erase users from all stored tables, and report per table how many rows went and how many are left.

    Ids are compared as they stand; one that no table holds changes nothing, and neither does a second run.
    """
    spark = warehouse.spark
    warehouse.create_table(ERASURES, "folder string, done boolean")
    for row in warehouse.table(ERASURES).groupBy("folder").agg(F.max("done").alias("done")).filter("NOT done").collect():
        _finish(warehouse, row.folder)
    tables = {name: warehouse.table(name) for name in TABLES}
    before = {name: rows.count() for name, rows in tables.items()}
    folder = fresh_dir(spark, "erasure")
    for name, rows in without_users(tables, user_ids).items():
        rows.write.parquet(f"{folder}/{name}")
    after = {name: spark.read.schema(TABLES[name][0]).parquet(f"{folder}/{name}").count() for name in TABLES}
    if before != after:
        _note(warehouse, folder, False)
        _finish(warehouse, folder)
    return spark.createDataFrame([(name, before[name] - after[name], after[name]) for name in TABLES],
                                 "table_name string, erased_rows long, kept_rows long")


def erase_test_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every table into a new database and erase the internal test accounts from it."""
    return erase_users(load_all(new_warehouse(spark, "erasure"), root), TEST_ACCOUNTS)
