"""Metrics kept current as events and orders stream in.

Daily active users, funnel reach and hourly revenue are streaming aggregations over deduplicated
keys, with no watermark, so a late event still updates its day, step or hour. Their results are
small (one row per day, step or hour); each micro-batch writes the whole result as a new snapshot
folder, so a batch replayed after a restart never touches what an earlier attempt wrote.

Session abandonment keeps one state row per open session and emits it once the session has been
quiet for a while, appending it to a Parquet table through the exactly-once file sink. A later
event reopens the session and it is emitted again; readers merge a session's emissions with a
maximum, as flags and the largest cart only grow.
"""

from __future__ import annotations

import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from plateflow.functions import clean_text, day_of, parse_amount, round_money
from plateflow.plans.tables import RAW_EVENTS, RAW_ORDERS
from plateflow.schemas import CART_STEP, COMPLETE_STEP, FUNNEL_STEPS
from plateflow.session import fresh_dir
from plateflow.streaming import session_state
from plateflow.streaming.ingest import read_stream, typed_orders, use_rocksdb_state

# Ship the pandas state function by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(session_state)


def daily_active_users(events: DataFrame) -> DataFrame:
    """Streaming distinct users per event date; repeats and late events are handled by state."""
    pairs = (events.filter(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
             .select(day_of("event_timestamp").alias("activity_date"), "user_id")
             .dropDuplicates(["activity_date", "user_id"]))
    return pairs.groupBy("activity_date").agg(F.count("*").alias("dau"))


def funnel_reach(events: DataFrame, steps=FUNNEL_STEPS) -> DataFrame:
    """Streaming distinct users per funnel step."""
    pairs = (events.select(clean_text("event_type").alias("event_type"), "user_id")
             .filter(F.col("user_id").isNotNull() & F.col("event_type").isin(*steps))
             .dropDuplicates(["event_type", "user_id"]))
    return pairs.groupBy("event_type").agg(F.count("*").alias("total_users"))


def hourly_revenue(orders: DataFrame) -> DataFrame:
    """Streaming orders and revenue per clock hour of order time (deduplicated orders in)."""
    return (orders.filter(F.col("order_timestamp").isNotNull())
            .groupBy(F.window("order_timestamp", "1 hour").alias("w"))
            .agg(F.count("*").alias("total_orders"), F.sum("order_value").alias("_revenue"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "total_orders", round_money("_revenue").alias("total_revenue")))


def start_snapshots(result: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Write the complete result of a streaming aggregation as a new snapshot folder each batch.

    Each batch writes ``<target>/batch=<id>-<attempt>``; nothing is overwritten or removed, so a
    batch replayed after a restart simply writes another folder. ``latest_snapshot`` reads the
    newest folder that was committed completely.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{target}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}")
    return (result.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The newest completely written snapshot below ``target`` (its folder holds ``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(target)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = [status.getPath().toString() for status in fs.listStatus(root)
            if status.isDirectory() and status.getPath().getName().startswith("batch=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))]
    if not done:
        raise FileNotFoundError(f"no complete snapshot below {target}")
    return spark.read.parquet(max(done, key=lambda path: path.rsplit("/", 1)[-1]))


def session_closes(events: DataFrame, idle: str = "30 minutes", cart: str = CART_STEP,
                   complete: str = COMPLETE_STEP, slots: int = 1024) -> DataFrame:
    """Emit each session's cart and completion flags once no event of it arrived for ``idle``.

    Sessions are hashed into ``slots`` state groups, so each Python call serves many sessions;
    raise ``slots`` with the number of concurrently open sessions to keep each slot's state small.
    """
    idle_ms = _millis(idle)
    event_type = clean_text("event_type")
    rows = (events.filter(F.col("session_id").isNotNull())
            .select("session_id",
                    F.coalesce((event_type == cart).cast("int"), F.lit(0)).alias("is_cart"),
                    F.coalesce((event_type == complete).cast("int"), F.lit(0)).alias("is_complete"),
                    (parse_amount("cart_value") * 100).cast("long").alias("cart_cents"),
                    F.pmod(F.xxhash64("session_id"), F.lit(slots)).alias("_slot")))
    return (rows.groupBy("_slot").applyInPandasWithState(
        session_state.session_closer(idle_ms), session_state.OUTPUT_SCHEMA,
        session_state.STATE_SCHEMA, "append", GroupStateTimeout.ProcessingTimeTimeout))


def merged_sessions(emitted: DataFrame) -> DataFrame:
    """One row per session from all its emissions, with the abandonment flag."""
    merged = emitted.groupBy("session_id").agg(
        F.max("reached_cart").cast("int").alias("reached_cart"),
        F.max("completed_order").cast("int").alias("completed_order"),
        F.max("cart_cents").alias("_cents"))
    abandoned = (F.col("reached_cart") == 1) & (F.col("completed_order") == 0)
    return merged.select("session_id", "reached_cart", "completed_order",
                         (F.col("_cents").cast("decimal(20,0)") / 100).cast("decimal(18,2)")
                         .alias("cart_value"),
                         F.when(abandoned, 1).otherwise(0).alias("abandoned"))


def start_session_closes(spark: SparkSession, folder: str, target: str, checkpoint: str,
                         idle: str = "30 minutes", trigger: str = "1 second") -> StreamingQuery:
    """Run ``session_closes`` over event files landing in ``folder``, appending emissions."""
    use_rocksdb_state(spark)
    stream = read_stream(spark, folder, RAW_EVENTS)
    return (session_closes(stream, idle).writeStream.format("parquet").outputMode("append")
            .option("path", target).option("checkpointLocation", checkpoint)
            .trigger(processingTime=trigger).start())


def _millis(duration: str) -> int:
    amount, unit = duration.split()
    scale = {"second": 1000, "minute": 60_000, "hour": 3_600_000}[unit.rstrip("s")]
    return int(float(amount) * scale)


def close_all_sessions(spark: SparkSession, folder: str, target: str, checkpoint: str, idle: str) -> None:
    """Read every event file available now, and return once each session was idle and is written.

    A batch takes all files that are there when it starts, except that the first one after a restart may
    repeat what was planned before. So after a later batch that found nothing new and left no open
    session, every session is written. There is no time limit; a failed stream raises.
    """
    query = start_session_closes(spark, folder, target, checkpoint, idle)
    try:
        while not query.awaitTermination(1):
            last = query.lastProgress
            if (last and last["stateOperators"] and last["batchId"] > query.recentProgress[0]["batchId"]
                    and not last["numInputRows"] and not any(op["numRowsTotal"] for op in last["stateOperators"])):
                return
        raise RuntimeError("the session stream stopped before all sessions were closed")
    finally:
        query.stop()


# Jobs taking (spark, root): run the stream over the files available now and return the result.


def stream_daily_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    use_rocksdb_state(spark)
    target = fresh_dir(spark, "dau-stream")
    start_snapshots(daily_active_users(read_stream(spark, root, RAW_EVENTS)), target,
                    fresh_dir(spark, "dau-stream-ckpt")).awaitTermination()
    return latest_snapshot(spark, target)


def stream_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    use_rocksdb_state(spark)
    target = fresh_dir(spark, "funnel-stream")
    start_snapshots(funnel_reach(read_stream(spark, root, RAW_EVENTS)), target,
                    fresh_dir(spark, "funnel-stream-ckpt")).awaitTermination()
    return latest_snapshot(spark, target)


def stream_hourly_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    use_rocksdb_state(spark)
    target = fresh_dir(spark, "revenue-stream")
    start_snapshots(hourly_revenue(typed_orders(read_stream(spark, root, RAW_ORDERS))), target,
                    fresh_dir(spark, "revenue-stream-ckpt")).awaitTermination()
    return latest_snapshot(spark, target)


def stream_session_abandonment_job(spark: SparkSession, root: str, idle: str = "2 seconds") -> DataFrame:
    """Close every session of the files available now (with a short idle time) and merge them."""
    target = fresh_dir(spark, "sessions-stream")
    close_all_sessions(spark, root, target, fresh_dir(spark, "sessions-stream-ckpt"), idle)
    return merged_sessions(spark.read.parquet(target))
