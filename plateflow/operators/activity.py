"""Active users per day, trailing week and calendar month.

Everything starts from distinct user-days, which bounds each user to one row per active date however
many events they fire. Trailing-week counts are exact without exploding every user-day into seven
copies: each user-day opens a coverage interval that the previous active day of the same user has
not already covered, and a running sum of interval starts and ends over the dates gives the number
of distinct users active in the trailing seven days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions import day_of


def user_days(events: DataFrame) -> DataFrame:
    """Distinct (user_id, activity_date) for events with a user and a timestamp."""
    return (events.filter(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
            .select("user_id", day_of("event_timestamp").alias("activity_date")).distinct())


def active_users(events: DataFrame) -> DataFrame:
    """Distinct users per event date, with WAU and MAU as the historical view computes them.

    The historical view tests each event against its own date inside a one-day group, so WAU and MAU
    always equal DAU on dated rows; on the row for events without a timestamp they are 0. A date
    whose events all lack a user still has a row, with 0 users.
    """
    daily = (events.groupBy(day_of("event_timestamp").alias("activity_date"))
             .agg(F.count_distinct("user_id").alias("DAU")))
    same = F.when(F.col("activity_date").isNotNull(), F.col("DAU")).otherwise(F.lit(0)).cast("long")
    return (daily.select("activity_date", "DAU", same.alias("WAU"), same.alias("MAU"))
            .orderBy(F.asc_nulls_first("activity_date")))


def dau_trend(active_rows: DataFrame, days: int = 30) -> DataFrame:
    """DAU of the latest ``days`` dates that have activity, newest first."""
    return (active_rows.filter(F.col("activity_date").isNotNull())
            .orderBy(F.desc("activity_date")).limit(days).select("activity_date", "DAU"))


def daily_active_users(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct users per event date, optionally per ``by`` event columns (a user counts in each)."""
    return (events.filter(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
            .groupBy(day_of("event_timestamp").alias("activity_date"), *by)
            .agg(F.count_distinct("user_id").alias("dau"))
            .orderBy("activity_date", *[F.asc_nulls_first(c) for c in by]))


def daily_active_users_by_device(events: DataFrame) -> DataFrame:
    """Distinct users per date and event device; a user on two devices counts under both."""
    return daily_active_users(events, ["device_type"])


def rolling_active_users(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Per active date: DAU, distinct users over that date and the 6 before, and in that month.

    One shuffle groups user-days by user (at most one row per user and date), where the previous
    active date of the user is found. From it each user-day yields:

    - a +1 at ``max(day, prev + 7)`` and a -1 at ``day + 7`` when that interval is not empty, so
      the running sum at date t counts users with an active day in ``[t - 6, t]``;
    - a +1 for its month when it is the user's first active day of that month.

    The remaining work runs on one row per date.
    """
    days = user_days(events)
    by_user = Window.partitionBy("user_id").orderBy("activity_date")
    prev = F.lag("activity_date").over(by_user)
    marked = days.select(
        "activity_date",
        F.when(prev.isNull(), F.col("activity_date"))
         .otherwise(F.greatest(F.col("activity_date"), F.date_add(prev, window_days)))
         .alias("_open"),
        (prev.isNull() | (F.trunc(prev, "month") != F.trunc("activity_date", "month")))
        .alias("_new_month"))
    close = F.date_add("activity_date", window_days)
    deltas = marked.select(F.explode(F.array(
        F.struct(F.col("activity_date").alias("d"), F.lit(0).alias("w"), F.lit(1).alias("dau"),
                 F.col("_new_month").cast("int").alias("m")),
        F.struct(F.col("_open").alias("d"), F.when(F.col("_open") < close, 1).otherwise(0).alias("w"),
                 F.lit(0).alias("dau"), F.lit(0).alias("m")),
        F.struct(close.alias("d"), F.when(F.col("_open") < close, -1).otherwise(0).alias("w"),
                 F.lit(0).alias("dau"), F.lit(0).alias("m")),
    )).alias("x")).select("x.*")
    per_date = deltas.groupBy("d").agg(F.sum("w").alias("w"), F.sum("dau").alias("dau"),
                                       F.sum("m").alias("m"))
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    month = Window.partitionBy(F.trunc("d", "month"))
    return (per_date
            .withColumn("WAU", F.sum("w").over(running))
            .withColumn("MAU", F.sum("m").over(month))
            .filter(F.col("dau") > 0)
            .select(F.col("d").alias("activity_date"), F.col("dau").cast("long").alias("DAU"),
                    F.col("WAU").cast("long").alias("WAU"), F.col("MAU").cast("long").alias("MAU"))
            .orderBy("activity_date"))


def weekly_active_users_by_channel(events: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct active users per week (from Monday) and acquisition channel; unknown users are dropped."""
    weeks = (user_days(events)
             .select("user_id", F.trunc("activity_date", "week").alias("week_start")).distinct())
    return (weeks.join(users.select("user_id", "channel"), "user_id")
            .groupBy("week_start", "channel").agg(F.count("*").alias("active_users"))
            .orderBy("week_start", F.asc_nulls_first("channel")))


def growth_accounting(events: DataFrame) -> DataFrame:
    """Each week's active users (from Monday) split into new, retained and returning, and those lost since the week before.

    Every user has at most one row per week, from which the weeks before and after are seen. A user who is gone the
    week after counts as lost there, though without a row of their own. Weeks without any activity have a row, too.
    """
    weeks = user_days(events).select("user_id", F.trunc("activity_date", "week").alias("week")).distinct()
    by_user = Window.partitionBy("user_id").orderBy("week")
    before, after = F.lag("week").over(by_user), F.lead("week").over(by_user)
    following = F.date_add("week", 7)
    kind = F.when(before.isNull(), "new").when(before == F.date_sub("week", 7), "retained").otherwise("returning")
    marks = F.array(F.struct("week", kind.alias("kind")), F.struct(following.alias("week"), F.when(after.isNull() | (after > following), "lost").alias("kind")))
    counts = weeks.select(marks.alias("marks")).select(F.inline("marks")).filter("kind IS NOT NULL").groupBy("week").agg(
        *[F.count_if(F.col("kind") == name).alias(f"{name}_users") for name in ("new", "retained", "returning", "lost")],
        F.max(F.when(F.col("kind") != "lost", F.col("week"))).alias("_active"))
    span = counts.agg(F.min("_active").alias("a"), F.max("_active").alias("b")).filter("a IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    filled = [F.coalesce(f"{name}_users", F.lit(0)).cast("long").alias(f"{name}_users") for name in ("new", "retained", "returning", "lost")]
    return (calendar.join(counts, "week", "left").select(F.col("week").alias("week_start"), *filled)
            .select("week_start", (F.col("new_users") + F.col("retained_users") + F.col("returning_users")).alias("active_users"),
                    "new_users", "retained_users", "returning_users", "lost_users")
            .orderBy("week_start"))
