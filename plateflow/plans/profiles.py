"""A stored history of user profiles that later exports extend.

Loading keeps each user's first profile; the history keeps all that follow, too. Versions are stored by the delivery
that brought them. A delivery is compared only with those before it and replaces what it wrote itself, so it can be
repeated at any time, after a stop part-way for example, without adding a version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.operators.loading import normalize_users
from plateflow.operators.profiles import PROFILE, new_versions, with_current
from plateflow.schemas import USERS
from plateflow.sources.catalog import Warehouse

HISTORY = "user_profile_history"


def record_profiles(warehouse: Warehouse, raw: DataFrame, delivery: int) -> DataFrame:
    """Add the profile changes in a raw user export (with its file-order column), and return the history.

    ``delivery`` numbers the exports in the order in which they were made.
    """
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in USERS)
    warehouse.create_table(HISTORY, f"{columns}, version int, delivery int", partitioned_by="delivery")
    before = warehouse.table(HISTORY).filter(F.col("delivery") < delivery)
    current = before.groupBy("user_id").agg(F.max_by(F.struct("version", *PROFILE), "version").alias("v")).select("user_id", "v.*")
    added = new_versions(normalize_users(raw), current)
    added.select(*USERS.names, "version", F.lit(delivery).alias("delivery")).write.insertInto(warehouse.name(HISTORY), overwrite=True)
    return profile_history(warehouse)


def profile_history(warehouse: Warehouse) -> DataFrame:
    """One row per user and version, counted from 1, with the last one marked as current."""
    return with_current(warehouse.table(HISTORY))
