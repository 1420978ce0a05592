"""Row rules that turn raw exports into typed table rows, and key deduplication.

The raw exports repeat rows, carry padded and mixed-case text and keep cart amounts as text. These
functions apply the typed tables' rules without leaving Spark's native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plateflow.functions import clean_text, parse_amount, parse_flag
from plateflow.schemas import EVENTS, ORDERS, SESSIONS, USERS
from plateflow.sources.parquet import FILE_ORDER


def normalize_users(raw: DataFrame) -> DataFrame:
    """Typed user rows: profile text trimmed and lower-cased, empty text NULL."""
    out = raw.select(
        "user_id", F.col("signup_date").cast("date").alias("signup_date"),
        *[clean_text(c).alias(c) for c in ("city", "device_type", "channel", "age_bucket")],
        *([FILE_ORDER] if FILE_ORDER in raw.columns else []))
    return out


def normalize_sessions(raw: DataFrame) -> DataFrame:
    """Typed session rows; every column passes unchanged."""
    return raw.select(*SESSIONS.names, *([FILE_ORDER] if FILE_ORDER in raw.columns else []))


def normalize_events(raw: DataFrame) -> DataFrame:
    """Typed event rows: type, city and device cleaned; cart amount text parsed to a decimal."""
    cleaned = {"event_type": clean_text("event_type"), "city": clean_text("city"),
               "device_type": clean_text("device_type"), "cart_value": parse_amount("cart_value")}
    return raw.select(*[cleaned.get(c, F.col(c)).alias(c) for c in EVENTS.names],
                      *([FILE_ORDER] if FILE_ORDER in raw.columns else []))


def clean_cart_values(raw: DataFrame) -> DataFrame:
    """Every raw event row with only ``cart_value`` parsed; no other column is touched."""
    return raw.select(*[parse_amount(c).alias(c) if c == "cart_value" else F.col(c)
                        for c in EVENTS.names])


def normalize_orders(raw: DataFrame) -> DataFrame:
    """Typed order rows: payment method and city cleaned, first-order text parsed to a boolean."""
    cleaned = {"payment_method": clean_text("payment_method"), "city": clean_text("city"),
               "is_first_order": parse_flag("is_first_order")}
    return raw.select(*[cleaned.get(c, F.col(c)).alias(c) for c in ORDERS.names],
                      *([FILE_ORDER] if FILE_ORDER in raw.columns else []))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every float and double column, so NaN never reaches a typed table."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))}
    return df.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if c in floating else F.col(c)
                       for c in df.columns])


def first_per_key(rows: DataFrame, key: str, order: str | None = None,
                  copies: bool = True) -> DataFrame:
    """One row per non-NULL key.

    With ``order``, the row with the smallest ``order`` value wins (the first in file order when
    ``order`` is the file-order column). Without it, the rows of a key are copies: with ``copies``
    (the exports' promise) a hash ``distinct`` over whole rows collapses them, which needs no sort;
    otherwise ``dropDuplicates`` keeps an arbitrary row per key, at the price of a sort-based
    aggregate. For that, rows are first dealt out by key: sorting them where they are read would hold
    the whole rows of a file split, however well they were compressed. The other forms combine before the
    shuffle. The order column is dropped.
    """
    keyed = rows.filter(F.col(key).isNotNull())
    if order is None:
        keyed = keyed.drop(*([FILE_ORDER] if FILE_ORDER in rows.columns else []))
        return keyed.distinct() if copies else keyed.repartition(key).dropDuplicates([key])
    others = [c for c in rows.columns if c not in (key, order)]
    if not others:
        return keyed.select(key).distinct()
    return (keyed.groupBy(key)
            .agg(F.min_by(F.struct(*others), F.col(order)).alias("_first"))
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in others]))


def rejected_values(users: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """Raw values that the loads discard: amounts and flags they cannot read, and later profiles that differ.

    ``users`` (with the file-order column), ``events`` and ``orders`` are raw exports. One row per distinct raw table,
    key, column and value, with the reason ``unreadable`` or ``conflict``. A profile value conflicts if it differs
    from the one in the user's first row after cleaning; NULL counts as a value.
    """
    def unreadable(rows: DataFrame, name: str, key: str, column: str, parsed: Column) -> DataFrame:
        return (rows.filter(F.col(key).isNotNull() & F.col(column).isNotNull() & parsed.isNull())
                .select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"), F.lit(column).alias("column_name"),
                        F.col(column).alias("raw_value"), F.lit("unreadable").alias("reason")).distinct())

    columns = [c for c in USERS.names if c != "user_id"]
    kept = first_per_key(normalize_users(users), "user_id", FILE_ORDER).select("user_id", F.struct(*columns).alias("_kept"))
    # Copies are merged first, so a user that is exported again and again does not weigh on one task of the join.
    profiles = users.filter("user_id IS NOT NULL").select("user_id", *columns).distinct()
    values = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_value"),
        (F.col(c).cast("date") if USERS[c].dataType == T.DateType() else clean_text(c)).eqNullSafe(F.col(f"_kept.{c}")).alias("_same"))
        for c in columns])
    conflicts = (profiles.join(kept, "user_id").select("user_id", F.explode(values).alias("v")).filter("NOT v._same")
                 .select(F.lit("app_users").alias("table_name"), F.col("user_id").alias("row_key"), "v.column_name", "v.raw_value",
                         F.lit("conflict").alias("reason")).distinct())
    return (conflicts.unionByName(unreadable(events, "app_events", "event_id", "cart_value", parse_amount("cart_value")))
            .unionByName(unreadable(orders, "food_orders", "order_id", "is_first_order", parse_flag("is_first_order"))))
