"""Tables derived from the event stream: sessions, orders, first-order flags, carried context and
visits cut by inactivity.

Per-session and per-user work never orders all events of one key in one task: session flags and
derived orders are aggregates that combine on the map side, first orders come from a per-user
minimum joined back, and carried context and inactivity visits are computed inside
(key, hour) buckets and stitched across buckets on a table of one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.schemas import COMPLETE_STEP, FUNNEL_STEPS


def build_sessions(events: DataFrame) -> DataFrame:
    """One row per session id: largest user id, first and last event time, date of the start."""
    return (events.filter(F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull())
            .groupBy("session_id")
            .agg(F.max("user_id").alias("user_id"), F.min("event_timestamp").alias("session_start"),
                 F.max("event_timestamp").alias("session_end"))
            .withColumn("session_date", F.to_date("session_start")))


def enrich_events(events: DataFrame, users: DataFrame,
                  columns: Sequence[str] = ("city", "device_type")) -> DataFrame:
    """Replace each event's ``columns`` with its user's profile values; unknown users get NULL.

    A left join on user_id; adaptive execution broadcasts the users side when it is small at run
    time and splits a very active user's events across tasks when it is not. It can only split when
    both sides arrive straight from a shuffle, so the profiles are first spread by all their
    columns: otherwise the join would run in the stage that built them.
    """
    profile = (users.select("user_id", *[F.col(c).alias(f"_user_{c}") for c in columns])
               .repartition("user_id", *[f"_user_{c}" for c in columns]))
    kept = [c for c in events.columns if c not in columns]
    return (events.join(profile, "user_id", "left")
            .select(*kept, *[F.col(f"_user_{c}").alias(c) for c in columns]))


def carry_session_context(events: DataFrame,
                          columns: Sequence[str] = ("restaurant_id", "cart_value"),
                          bucket: str = "hour") -> DataFrame:
    """Carry the latest non-NULL ``columns`` value of a session forward onto its later events.

    Events are ordered by time, then event id, within the session; earlier events stay NULL. Events
    without a session or a time keep their own values: each forms a partition of its own.

    The running window is partitioned by (session, time bucket), so one enormous session is spread
    over many tasks. Each bucket's last carried value is read off that window's output, carried
    across the session's earlier buckets on a table of one row per bucket, and left-joined back to
    fill events whose bucket has no value of its own yet. Session and bucket form a single key that
    is never NULL, so the join keeps the window's partitioning and moves only the bucket table.
    """
    placed = F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull()
    part = F.struct("session_id", F.when(~placed, F.col("event_id")).alias("solo"),
                    F.date_trunc(bucket, "event_timestamp").alias("bucket"))
    so_far = (Window.partitionBy("_part").orderBy("event_timestamp", "event_id")
              .rowsBetween(Window.unboundedPreceding, 0))
    local = (events.select("event_id", "event_timestamp", *columns, part.alias("_part"))
             .select("event_id", "event_timestamp", "_part",
                     *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in columns]))
    at = F.struct(F.col("event_timestamp").alias("t"), F.col("event_id").alias("i"))
    ends = local.groupBy("_part").agg(*[F.max_by(F.col(c), at).alias(f"_end_{c}") for c in columns])
    earlier = (Window.partitionBy("_part.session_id", "_part.solo").orderBy("_part.bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    inherited = ends.select("_part", *[F.last(f"_end_{c}", ignorenulls=True).over(earlier).alias(f"_in_{c}")
                                       for c in columns])
    return (local.join(inherited, "_part", "left")
            .select("event_id", F.col("_part.session_id").alias("session_id"), "event_timestamp",
                    *[F.coalesce(c, f"_in_{c}").alias(c) for c in columns]))


def orders_from_events(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS,
                       complete: str = COMPLETE_STEP) -> DataFrame:
    """One order per session whose last funnel event (by time, then id) is ``complete``.

    A single aggregate per session finds the last funnel event, the latest non-NULL cart value and
    restaurant, and the session's first event of any type, which dates the order. The order id is
    ``ORD`` and the completing event id padded to 8 digits.
    """
    timed = events.filter(F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull())
    funnel_event = F.col("event_type").isin(*steps)
    at = F.struct(F.col("event_timestamp").alias("t"), F.col("event_id").alias("i"))

    def latest(value: str) -> F.Column:
        ok = funnel_event & F.col(value).isNotNull()
        return F.max(F.when(ok, F.struct(at.alias("at"), F.col(value).alias("v")))).getField("v")

    per_session = timed.groupBy("session_id").agg(
        F.max(F.when(funnel_event, F.struct(at.alias("at"), F.col("event_type").alias("type"))))
        .alias("_last"),
        F.max(F.when(funnel_event, F.col("user_id"))).alias("user_id"),
        F.min("event_timestamp").alias("_first_ts"),
        latest("cart_value").alias("order_value"),
        latest("restaurant_id").alias("restaurant_id"))
    return (per_session.filter(F.col("_last.type") == complete)
            .select("session_id",
                    F.format_string("ORD%08d", F.col("_last.at.i")).alias("order_id"),
                    "user_id", F.to_date("_first_ts").alias("order_date"),
                    F.col("_last.at.t").alias("order_timestamp"),
                    F.col("order_value").cast("decimal(18,2)").alias("order_value"),
                    "restaurant_id"))


def flag_first_orders(orders: DataFrame) -> DataFrame:
    """Mark each user's earliest order (by timestamp, then order id) as the first; ignore the stored flag.

    The earliest (timestamp, order id) per user is an aggregate that combines on the map side. It is
    joined back on the order id, which is unique, so a user with millions of orders is never in one
    task.
    """
    key = F.struct(F.col("order_timestamp").alias("t"), F.col("order_id").alias("o"))
    firsts = (orders.filter(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.min(key).alias("_first"))
              .select(F.col("_first.o").alias("order_id"), F.lit(True).alias("_is_first")))
    return (orders.select("order_id", "user_id").join(firsts, "order_id", "left")
            .select("order_id", "user_id",
                    F.coalesce("_is_first", F.lit(False)).alias("is_first_order")))


def sessions_by_inactivity_gap(events: DataFrame, gap_minutes: int = 30,
                               bucket: str = "hour") -> DataFrame:
    """Visits cut from event times alone: a new visit starts after more than ``gap_minutes`` idle.

    To keep a user with a huge event count from landing in one task, events are cut inside
    (user, time bucket) partitions. A table of one row per bucket then decides, from the previous
    bucket's last event, whether a bucket's first event opens a visit, and carries the start of the
    latest visit forward to buckets that open none. Exactly ``gap_minutes`` does not cut.
    """
    gap_micros = gap_minutes * 60 * 1_000_000
    timed = (events.filter(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
             .select("user_id", F.col("event_timestamp").alias("ts"))
             .withColumn("_bucket", F.date_trunc(bucket, "ts")))
    in_bucket = Window.partitionBy("user_id", "_bucket").orderBy("ts")
    prev = F.lag("ts").over(in_bucket)
    local = timed.withColumn(
        "_local_cut", prev.isNotNull() & (F.timestamp_diff("MICROSECOND", prev, "ts") > gap_micros))

    buckets = local.groupBy("user_id", "_bucket").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"),
        F.max(F.when(F.col("_local_cut"), F.col("ts"))).alias("_last_local_cut"))
    by_user = Window.partitionBy("user_id").orderBy("_bucket")
    before = by_user.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("_last").over(by_user)
    opens = prev_last.isNull() | (F.timestamp_diff("MICROSECOND", prev_last, "_first") > gap_micros)
    stitched = (buckets.withColumn("_opens", opens)
                .withColumn("_last_start", F.coalesce(F.col("_last_local_cut"),
                                                      F.when(F.col("_opens"), F.col("_first"))))
                .withColumn("_inherited", F.last("_last_start", ignorenulls=True).over(before))
                .select("user_id", "_bucket", "_opens", "_first", "_inherited"))

    # By range, not by row: events that share the visit's first timestamp belong to it in any order.
    so_far = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cut = F.col("_local_cut") | ((F.col("ts") == F.col("_first")) & F.col("_opens"))
    visits = (local.join(stitched, ["user_id", "_bucket"], "left")
              .withColumn("visit_start", F.coalesce(F.max(F.when(cut, F.col("ts"))).over(so_far),
                                                    F.col("_inherited"))))
    return (visits.groupBy("user_id", "visit_start")
            .agg(F.max("ts").alias("visit_end"), F.count("*").alias("event_count")))
