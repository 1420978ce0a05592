"""Visit length from the stored sessions table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def session_length_by_device(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Per user device: sessions, closed sessions, and mean and longest closed duration in seconds.

    The device comes from the user's profile; sessions of unknown or missing users fall in the NULL
    group. A session is closed when it has an end time. Sessions are summed per user before the join,
    so a very active user is one row of it.
    """
    micros = F.timestamp_diff("MICROSECOND", "session_start", "session_end")
    per_user = sessions.groupBy("user_id").agg(
        F.count("session_id").alias("_sessions"), F.count("session_end").alias("_closed"),
        F.count(micros).alias("_timed"), F.sum(micros.cast("double")).alias("_total"),
        F.max(micros).alias("_longest"))
    return (per_user.join(users.select("user_id", "device_type"), "user_id", "left")
            .groupBy("device_type")
            .agg(F.sum("_sessions").alias("sessions"),
                 F.sum("_closed").alias("closed_sessions"),
                 (F.sum("_total") / F.nullif(F.sum("_timed"), F.lit(0)) / 1e6).alias("avg_duration_seconds"),
                 F.floor(F.max("_longest") / 1e6).cast("long").alias("max_duration_seconds"))
            .orderBy(F.asc_nulls_first("device_type")))
