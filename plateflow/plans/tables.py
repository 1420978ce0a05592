"""The typed ("loaded") tables, built inside the query plan from a folder of raw exports.

A report that reads these gets the same rows the load jobs store, without a round trip through
storage. ``unique=False`` skips the per-key deduplication shuffle; it is meant for metrics that are
unchanged by exact repeats (distinct counts, minimum, maximum, presence flags). The raw exports
promise that rows sharing an event_id, session_id or order_id are copies, so the shortcut is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plateflow.operators.loading import (
    first_per_key,
    normalize_events,
    normalize_orders,
    normalize_sessions,
    normalize_users,
)
from plateflow.sources.parquet import FILE_ORDER, read_table

RAW_USERS = "app_users"
RAW_SESSIONS = "app_sessions"
RAW_EVENTS = "app_events"
RAW_ORDERS = "food_orders"


def loaded_users(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per user_id: the first export row in file order, profile text cleaned.

    ``columns`` (including user_id) keeps only those profile columns of that first row, so the
    scan reads just them.
    """
    rows = normalize_users(read_table(spark, root, RAW_USERS, file_order=True))
    if columns is not None:
        rows = rows.select(*columns, FILE_ORDER)
    return first_per_key(rows, "user_id", FILE_ORDER)


def loaded_sessions(spark: SparkSession, root: str, unique: bool = True) -> DataFrame:
    """One row per session_id (repeats are copies)."""
    rows = normalize_sessions(read_table(spark, root, RAW_SESSIONS))
    return first_per_key(rows, "session_id") if unique else rows.filter("session_id IS NOT NULL")


def loaded_events(spark: SparkSession, root: str, unique: bool = True,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Typed events; one row per event_id unless ``unique`` is False (see module notes).

    ``columns`` (which must include event_id when ``unique``) keeps only those columns before the
    deduplication, so the scan reads just them and the hash aggregate keys on just them.
    """
    rows = normalize_events(read_table(spark, root, RAW_EVENTS))
    return _unique(rows, "event_id", columns) if unique else _pick(rows, columns)


def loaded_orders(spark: SparkSession, root: str, unique: bool = True,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Typed orders; one row per order_id unless ``unique`` is False (see module notes)."""
    rows = normalize_orders(read_table(spark, root, RAW_ORDERS)).filter("order_id IS NOT NULL")
    return _unique(rows, "order_id", columns) if unique else _pick(rows, columns)


def _pick(rows: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    return rows if columns is None else rows.select(*columns)


def _unique(rows: DataFrame, key: str, columns: Sequence[str] | None) -> DataFrame:
    """One row per key. With ``columns``, a hash distinct over just those columns (copies are
    identical, so this is one row per key); without, ``dropDuplicates``, whose unused columns
    Catalyst prunes from the scan."""
    if columns is None:
        return first_per_key(rows, key, copies=False)
    return first_per_key(rows.select(*columns), key)


def raw_users(spark: SparkSession, root: str) -> DataFrame:
    """The user export as delivered."""
    return read_table(spark, root, RAW_USERS)
