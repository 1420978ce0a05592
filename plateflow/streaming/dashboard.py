"""One continuous run that keeps daily active users, funnel reach and hourly revenue current.

Both feeds become rows of one shape: what is counted, the day, step or hour it belongs to, and the user or
order that counts there. A single streaming query drops repeats and counts the rest, so one checkpoint covers
both feeds, and a restart goes on where the run stopped. There is no watermark: a late row still corrects its
day or hour. Each micro-batch writes the whole result, which is small, as a new snapshot; readers take the
newest complete one at any time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plateflow.functions import clean_text
from plateflow.plans.tables import RAW_EVENTS, RAW_ORDERS
from plateflow.schemas import FUNNEL_STEPS
from plateflow.streaming.ingest import read_stream, use_rocksdb_state
from plateflow.streaming.live import latest_snapshot


def counted_rows(events: DataFrame, orders: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Both feeds as rows of ``kind``, ``bucket``, ``member`` (who counts there) and ``amount``."""
    step = clean_text("event_type")
    places = F.array(F.struct(F.lit("active_users").alias("kind"), F.date_format("event_timestamp", "yyyy-MM-dd").alias("bucket")),
                     F.struct(F.lit("funnel_users").alias("kind"), F.when(step.isin(*steps), step).alias("bucket")))
    members = (events.select(F.inline(places), F.col("user_id").alias("member"), F.lit(None).cast("decimal(18,2)").alias("amount")))
    hours = orders.select(F.lit("orders").alias("kind"), F.date_format("order_timestamp", "yyyy-MM-dd HH:00").alias("bucket"),
                          F.col("order_id").alias("member"), F.col("order_value").cast("decimal(18,2)").alias("amount"))
    return members.unionByName(hours).filter("bucket IS NOT NULL AND member IS NOT NULL")


def live_totals(rows: DataFrame) -> DataFrame:
    """Members and summed amounts of each bucket; a member counts once, however often it is delivered."""
    return (rows.dropDuplicates(["kind", "bucket", "member"]).groupBy("kind", "bucket")
            .agg(F.count("*").alias("members"), F.sum("amount").alias("amount")))


def result_rows(totals: DataFrame) -> DataFrame:
    """One row per metric and bucket; hours give both their orders and their revenue."""
    count = F.struct(F.col("kind").alias("metric"), "bucket", F.col("members").cast("decimal(18,2)").alias("value"))
    revenue = F.struct(F.lit("revenue").alias("metric"), "bucket", F.col("amount").cast("decimal(18,2)").alias("value"))
    return totals.select(F.inline(F.when(F.col("kind") == "orders", F.array(count, revenue)).otherwise(F.array(count))))


def start_live_dashboard(spark: SparkSession, folder: str, target: str, checkpoint: str, every: str = "10 seconds",
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Follow the event and order files in ``folder`` until the query is stopped, new ones included.

    Start it again with the same ``target`` and ``checkpoint`` to go on after a stop.
    """
    use_rocksdb_state(spark)
    feeds = [read_stream(spark, folder, name, max_files_per_trigger) for name in (RAW_EVENTS, RAW_ORDERS)]

    def write(batch: DataFrame, number: int) -> None:
        # Shuffled to one file: merely joining partitions would run all state and counting in one task.
        result_rows(batch).repartition(1).write.parquet(f"{target}/batch={number:012d}-{uuid.uuid4().hex[:8]}")

    return (live_totals(counted_rows(*feeds)).writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(processingTime=every).start())


def live_dashboard(spark: SparkSession, target: str) -> DataFrame:
    """The result as of the last finished micro-batch, also while the run goes on."""
    return latest_snapshot(spark, target).select("metric", "bucket", "value")
