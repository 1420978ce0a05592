"""Versions of user profiles, as later exports change them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.schemas import USERS
from plateflow.sources.parquet import FILE_ORDER

PROFILE = [c for c in USERS.names if c != "user_id"]

# Rows of a file whose changes are found in one go. One user may have any number of rows.
BLOCK = 1 << 20


def new_versions(rows: DataFrame, current: DataFrame, block: int = BLOCK) -> DataFrame:
    """The profile versions that ``rows`` (typed users with the file-order column) add to ``current``.

    A row opens a version if its profile differs from that of the same user's row before it, in file order; the first
    one is compared with the user's row in ``current`` (``user_id``, ``version`` and the profile columns; one row per
    user). Two NULLs are equal. Rows without a user are left out.

    Changes are found within blocks of each file first. Only one row per user and block is then needed to join the
    blocks, so a user who fills much of the export does not end up in one task.
    """
    profile = F.struct(*PROFILE)
    placed = rows.filter("user_id IS NOT NULL").select(
        "user_id", F.struct(F.col(f"{FILE_ORDER}.file").alias("file"), F.floor(F.col(f"{FILE_ORDER}.row") / block).alias("part")).alias("block"),
        F.col(f"{FILE_ORDER}.row").alias("row"), profile.alias("profile"))
    within = Window.partitionBy("user_id", "block").orderBy("row")
    starts = (placed.withColumn("before", F.lag("profile").over(within)).filter("before IS NULL OR NOT before <=> profile")
              .withColumn("n", F.row_number().over(within)).select("user_id", "block", "n", "profile"))
    blocks = starts.groupBy("user_id", "block").agg(F.max("n").alias("count"), F.min_by("profile", "n").alias("first"), F.max_by("profile", "n").alias("last"))
    earlier = Window.partitionBy("user_id").orderBy("block")
    known = current.select("user_id", F.col("version").alias("stored"), profile.alias("kept"))
    joined = (blocks.join(known, "user_id", "left")
              .withColumn("same", F.coalesce(F.lag("last").over(earlier), "kept").eqNullSafe(F.col("first")).cast("int"))
              .withColumn("added", F.col("count") - F.col("same"))
              .select("user_id", "block", "same", (F.coalesce("stored", F.lit(0)) + F.sum("added").over(earlier) - F.col("added") - F.col("same")).alias("offset")))
    return (starts.join(joined, ["user_id", "block"]).filter("n > same")
            .select("user_id", (F.col("offset") + F.col("n")).cast("int").alias("version"), "profile.*"))


def with_current(versions: DataFrame) -> DataFrame:
    """Mark each user's last version. The last one is found by an aggregate, so a long history is not gathered in one task."""
    last = versions.groupBy("user_id").agg(F.max("version").alias("_last"))
    return versions.join(last, "user_id").select("user_id", "version", *PROFILE, (F.col("version") == F.col("_last")).alias("is_current"))
