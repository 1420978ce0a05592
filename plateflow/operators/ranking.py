"""Exact global positions in a sort order, without funnelling rows through one task.

A window with no partition moves every row into a single task. Here the rows are range-partitioned
and sorted by Spark, each sorted partition numbers its own rows, and a table of partition sizes (one
row per partition, so small by construction) turns those local numbers into global positions. The
sorted rows are checkpointed first so both uses see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.session import ensure_checkpoint_dir


def global_positions(df: DataFrame, order_by: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row when sorted by ``order_by``.

    Ties get consecutive positions in an unspecified order; make the order total (for example with
    a key as the last sort column) when positions must be reproducible.
    """
    ensure_checkpoint_dir(df.sparkSession)
    numbered = (df.orderBy(*order_by)
                .select("*", F.spark_partition_id().alias("_part"),
                        F.monotonically_increasing_id().alias("_row_id"))
                .checkpoint(eager=True))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (numbered.groupBy("_part")
               .agg(F.count("*").alias("_n"), F.min("_row_id").alias("_first_id"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select("_part", "_first_id", "_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_row_id") - F.col("_first_id") + 1)
            .drop("_part", "_row_id", "_first_id", "_offset"))
