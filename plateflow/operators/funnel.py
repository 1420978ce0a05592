"""Step funnels: how many users reach each step, and how sessions move through the steps.

Reach is counted per distinct user, so every funnel first reduces events to distinct
(slice, step, user) triples with map-side combining; one very active user then weighs no more than
any other. Windows only run over the handful of aggregated step rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions import pct, step_position
from plateflow.schemas import FUNNEL_STEPS

FUNNEL_COLUMNS = ("event_type", "total_users", "conversion_rate_pct", "step_drop_off_pct")


def _step_events(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    return events.filter(F.col("user_id").isNotNull() & F.col("event_type").isin(*steps))


def _with_rates(reach: DataFrame, steps: Sequence[str], slice_cols: Sequence[str] = ()) -> DataFrame:
    """Add conversion from the slice's earliest present step and the ratio to the previous one."""
    ordered = Window.partitionBy(*slice_cols).orderBy("_pos")
    return (reach.withColumn("_pos", step_position("event_type", steps))
            .withColumn("conversion_rate_pct",
                        pct("total_users", F.first("total_users").over(ordered)))
            .withColumn("_prev", F.lag("total_users").over(ordered)))


def funnel(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Distinct users per step, as a share of the first present step and of the previous one.

    ``step_drop_off_pct`` keeps the metric's historical meaning: the share *retained* from the
    previous present step (current over previous), NULL on the earliest step. Reach ignores event
    order and sessions, so a rate may exceed 100. Steps nobody reached have no row, and event types
    outside ``steps`` are ignored. Rows come in step order.
    """
    reach = (_step_events(events, steps).groupBy("event_type")
             .agg(F.count_distinct("user_id").alias("total_users")))
    return (_with_rates(reach, steps)
            .withColumn("step_drop_off_pct", pct("total_users", "_prev"))
            .orderBy("_pos").select(*FUNNEL_COLUMNS))


def funnel_losses(funnel_rows: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Users lost at each transition: previous present step minus this step, and its percentage.

    Negative when more users reached the later step. The earliest step has no row.
    """
    ordered = Window.orderBy("_pos")
    return (funnel_rows.withColumn("_pos", step_position("event_type", steps))
            .withColumn("_prev", F.lag("total_users").over(ordered))
            .filter(F.col("_prev").isNotNull())
            .withColumn("lost_users", (F.col("_prev") - F.col("total_users")).cast("long"))
            .withColumn("lost_pct", pct("lost_users", "_prev"))
            .orderBy("_pos").select("event_type", "lost_users", "lost_pct"))


def top_drop_off_steps(funnel_rows: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` steps with the largest step ratio (those losing the fewest users), ties by name."""
    return (funnel_rows.filter(F.col("step_drop_off_pct").isNotNull())
            .orderBy(F.desc("step_drop_off_pct"), F.asc("event_type")).limit(k)
            .select("event_type", "step_drop_off_pct"))


def funnel_by_profile(events: DataFrame, users: DataFrame, column: str,
                      steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """The funnel per value of a user profile ``column``; events of unknown users are dropped.

    Events shrink to distinct (user, step) pairs before the join with users, so the join moves at
    most one row per user and step. NULL is a value of its own.
    """
    pairs = _step_events(events, steps).select("user_id", "event_type").distinct()
    reach = (pairs.join(users.select("user_id", column), "user_id", "inner")
             .groupBy(column, "event_type").agg(F.count("user_id").alias("total_users")))
    return (_with_rates(reach, steps, [column])
            .orderBy(F.asc_nulls_first(column), "_pos")
            .select(column, "event_type", "total_users", "conversion_rate_pct"))


def funnel_by_channel(events: DataFrame, users: DataFrame,
                      steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """The funnel per acquisition channel of the user."""
    return funnel_by_profile(events, users, "channel", steps)


def funnel_by_city(events: DataFrame, users: DataFrame,
                   steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """The funnel per home city of the user (from the profile, not the event)."""
    return funnel_by_profile(events, users, "city", steps)


def funnel_by_device(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """The funnel per event device; a user seen on two devices counts under both."""
    reach = (_step_events(events, steps).groupBy("device_type", "event_type")
             .agg(F.count_distinct("user_id").alias("total_users")))
    return (_with_rates(reach, steps, ["device_type"])
            .orderBy(F.asc_nulls_first("device_type"), "_pos")
            .select("device_type", "event_type", "total_users", "conversion_rate_pct"))


def session_depth_distribution(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Sessions by the deepest step they reach, and each depth's share of sessions with a depth."""
    depth = (events.filter(F.col("session_id").isNotNull())
             .withColumn("_pos", step_position("event_type", steps))
             .filter(F.col("_pos") > 0)
             .groupBy("session_id").agg(F.max("_pos").alias("depth")))
    counts = depth.groupBy("depth").agg(F.count("*").alias("sessions"))
    return (counts
            .withColumn("step_name", F.element_at(F.array(*[F.lit(s) for s in steps]), F.col("depth")))
            .withColumn("pct", pct("sessions", F.sum("sessions").over(Window.partitionBy())))
            .orderBy("depth").select("depth", "step_name", "sessions", "pct"))


def step_transition_times(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS,
                          bucket: str = "hour") -> DataFrame:
    """Time between an event and the next event of its session when that one is the next step.

    Transitions are found inside (session, time bucket) partitions, so one enormous session is spread
    over many tasks. Each bucket is then reduced to one row: its first and last event and its totals
    per step. The last event of a bucket pairs with the first of the session's next bucket, and the
    totals of both kinds are added up. Events are read and shuffled once.
    """
    rows = (events.filter(F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull()
                          & F.col("event_type").isin(*steps))
            .select("session_id", F.date_trunc(bucket, "event_timestamp").alias("_bucket"),
                    F.struct(F.col("event_timestamp").alias("t"), F.col("event_id").alias("i"),
                             step_position("event_type", steps).alias("p")).alias("_at")))

    def micros(here: str, following: str, step: int | None = None) -> F.Column:
        """Time from one event to the following one if that is the next step, else NULL."""
        hop = F.col(f"{following}.p") == F.col(f"{here}.p") + 1
        if step is not None:
            hop &= F.col(f"{here}.p") == step
        return F.when(hop, F.timestamp_diff("MICROSECOND", F.col(f"{here}.t"), F.col(f"{following}.t")))

    def totals(step: int) -> F.Column:
        took = micros("_at", "_next", step)
        return F.struct(F.lit(step).alias("p"), F.count(took).alias("n"), F.sum(took).alias("sum"), F.max(took).alias("max"))

    in_bucket = Window.partitionBy("session_id", "_bucket").orderBy("_at")
    buckets = (rows.withColumn("_next", F.lead("_at").over(in_bucket)).groupBy("session_id", "_bucket")
               .agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"),
                    F.array(*[totals(p) for p in range(1, len(steps))]).alias("_within")))
    stitched = buckets.withColumn("_then", F.lead("_first").over(Window.partitionBy("session_id").orderBy("_bucket")))
    took = micros("_last", "_then")
    across = F.struct(F.col("_last.p").alias("p"), F.when(took.isNotNull(), 1).otherwise(0).cast("long").alias("n"),
                      took.alias("sum"), took.alias("max"))
    names = F.array(*[F.lit(s) for s in steps])
    return (stitched.select(F.inline(F.concat("_within", F.array(across)))).filter("n > 0").groupBy("p")
            .agg(F.sum("n").alias("transitions"), (F.sum("sum") / F.sum("n") / 1e6).alias("avg_seconds"),
                 F.floor(F.max("max") / 1e6).cast("long").alias("max_seconds"))
            .orderBy("p")
            .select(F.element_at(names, F.col("p")).alias("from_step"), F.element_at(names, F.col("p") + 1).alias("to_step"),
                    "transitions", "avg_seconds", "max_seconds"))


def session_paths(events: DataFrame, pieces: int | None = None) -> DataFrame:
    """How many sessions follow each exact sequence of event types, ordered by time, then event id.

    Events are dealt out in sorted ranges of about equal size, so a session of any size is spread over as many
    tasks as it needs. Each range joins its part of a session's path, and the parts are joined in turn.
    ``pieces`` sets the number of ranges; by default it is the number of shuffle partitions.
    """
    at = F.struct(F.col("event_timestamp").alias("t"), F.col("event_id").alias("i"), F.col("event_type").alias("type"))
    complete = F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull() & F.col("event_type").isNotNull()
    placed = (events.filter(complete).select("session_id", at.alias("at"))
              .repartitionByRange(*([pieces] if pieces else []), "session_id", "at")
              .select("session_id", "at", F.spark_partition_id().alias("piece")))
    joined = lambda parts: F.array_join(parts, " > ")
    parts = (placed.groupBy("session_id", "piece").agg(F.array_sort(F.collect_list("at")).alias("steps"))
             .select("session_id", F.struct("piece", joined(F.col("steps.type")).alias("path")).alias("part")))
    paths = parts.groupBy("session_id").agg(F.array_sort(F.collect_list("part")).alias("parts")).select(joined(F.col("parts.path")).alias("path"))
    counts = paths.groupBy("path").agg(F.count("*").alias("sessions"))
    return (counts.select("path", "sessions", pct("sessions", counts.agg(F.sum("sessions")).scalar()).alias("sessions_pct"))
            .orderBy(F.desc("sessions"), "path"))
