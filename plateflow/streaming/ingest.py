"""Continuous ingest of the event stream and the order feed into the stored tables, exactly once.

Files landing in a source folder are read as a stream in arrival order. Each micro-batch goes through
the same load as a batch file: the same row rules, and only keys that the table does not hold yet are
appended. A repeated delivery is therefore stored once however far apart its copies arrive, and so is
a row that an earlier batch load stored. Nothing is dropped for lateness. The checkpoint records which
files are done; a batch that was cut off and runs again adds only what is still missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plateflow.operators.loading import normalize_orders
from plateflow.plans.loads import load_events, load_orders, new_warehouse
from plateflow.plans.tables import RAW_EVENTS, RAW_ORDERS
from plateflow.schemas import ORDERS
from plateflow.session import fresh_dir
from plateflow.sources.catalog import Warehouse

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store for new streaming queries, unless one is configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def read_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table as its files land: ``<name>*.parquet`` in ``folder``, single files or folders of part files."""
    path = f"{folder.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def typed_orders(stream: DataFrame) -> DataFrame:
    """Order rows under the load rules, one per order id across the whole stream."""
    return (normalize_orders(stream).filter("order_id IS NOT NULL")
            .dropDuplicates(["order_id"]).select(*ORDERS.names))


def ingest(warehouse: Warehouse, load: Callable[[Warehouse, DataFrame], DataFrame], stream: DataFrame,
           checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Run ``load`` on every micro-batch: of the files there now, or from now on every ``processing_time``."""

    def append(batch: DataFrame, _: int) -> None:
        load(Warehouse(batch.sparkSession, warehouse.database, warehouse.location), batch)

    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def ingest_events(warehouse: Warehouse, folder: str, checkpoint: str, max_files_per_trigger: int | None = None,
                  processing_time: str | None = None) -> StreamingQuery:
    stream = read_stream(warehouse.spark, folder, RAW_EVENTS, max_files_per_trigger)
    return ingest(warehouse, load_events, stream, checkpoint, processing_time)


def ingest_orders(warehouse: Warehouse, folder: str, checkpoint: str, max_files_per_trigger: int | None = None,
                  processing_time: str | None = None) -> StreamingQuery:
    stream = read_stream(warehouse.spark, folder, RAW_ORDERS, max_files_per_trigger)
    return ingest(warehouse, load_orders, stream, checkpoint, processing_time)


def stream_events_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every event file available now into a new database and return its events table."""
    warehouse = new_warehouse(spark, "event_stream")
    ingest_events(warehouse, root, fresh_dir(spark, "events-stream-ckpt")).awaitTermination()
    return warehouse.table("events")


def stream_orders_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every order file available now into a new database and return its orders table."""
    warehouse = new_warehouse(spark, "order_stream")
    ingest_orders(warehouse, root, fresh_dir(spark, "orders-stream-ckpt")).awaitTermination()
    return warehouse.table("orders")
