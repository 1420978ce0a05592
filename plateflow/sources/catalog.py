"""The analytics database: five typed tables in the Spark catalog, loaded with keyed appends."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plateflow.operators.loading import first_per_key
from plateflow.schemas import TABLES
from plateflow.session import path_exists

# The table that keeps the definitions of stored views.
VIEWS = "stored_views"

# Keys that are sent to every executor at most.
FEW = 1_000_000


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """A catalog database whose files live at ``location``, with the five typed tables.

    Loads append only rows whose key the table does not hold yet (stored rows win), so loading a
    file twice, or rerunning a load that stopped part-way, leaves the table as one full load would.
    Each append is one Spark write job, committed as a whole by the file output committer.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location

    def create_tables(self) -> DataFrame:
        """Create the database and any missing table; report every table's columns.

        Existing tables and their rows are kept. With a ``location``, each table has its own folder
        there, so another process finds the rows again by creating the tables over the same folder.
        Views that were stored there come back, too.
        """
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")
        for name, (schema, _) in TABLES.items():
            self.create_table(name, schema)
        if self.location and path_exists(self.spark, f"{self.location}/{VIEWS}"):
            self.create_table(VIEWS, "name string, statement string")
            self._create_views({row.name: row.statement for row in self.table(VIEWS).collect()})
        return self.columns()

    def create_table(self, name: str, schema: T.StructType | str, partitioned_by: str | None = None) -> None:
        """Create a table unless it is there. One that another process left at the location has its rows again.

        Overwriting a partitioned table replaces only the partitions that are written.
        """
        if self.spark.catalog.tableExists(self.name(name)):
            return
        columns = schema if isinstance(schema, str) else _ddl(schema)
        parts = f" OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
        where = f" LOCATION '{self.location}/{name}'" if self.location else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(name)} ({columns}) USING parquet{parts}{where}")
        if partitioned_by and self.location and path_exists(self.spark, f"{self.location}/{name}"):
            self.spark.catalog.recoverPartitions(self.name(name))

    def store_views(self, statements: Mapping[str, str]) -> None:
        """Create views and keep their definitions with the tables. A statement calls the database ``{database}``."""
        self._create_views(statements)
        self.create_table(VIEWS, "name string, statement string")
        kept = {row.name: row.statement for row in self.table(VIEWS).collect()}
        if kept != kept | dict(statements):
            rows = self.spark.createDataFrame(list((kept | dict(statements)).items()), "name string, statement string")
            rows.coalesce(1).write.insertInto(self.name(VIEWS), overwrite=True)

    def _create_views(self, statements: Mapping[str, str]) -> None:
        for name, statement in statements.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(name)} AS {statement.replace('{database}', f'`{self.database}`')}")

    def columns(self) -> DataFrame:
        """One row per table and column with its type and 1-based position, as the catalog has it.

        Types use Spark's short names, with ``long`` for 64-bit integers.
        """
        rows = []
        for name in TABLES:
            for i, col in enumerate(self.spark.catalog.listColumns(f"{self.database}.{name}"), start=1):
                rows.append((name, col.name, "long" if col.dataType == "bigint" else col.dataType, i))
        return self.spark.createDataFrame(
            rows, "table_name string, column_name string, data_type string, ordinal int")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def table(self, table: str) -> DataFrame:
        """The rows stored now, those that other sessions and streams appended since the last look included."""
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def append_new(self, table: str, rows: DataFrame, span: tuple | None = None) -> None:
        """Append ``rows`` (already one per key) whose key is not stored yet; NULL keys are rejected.

        ``span``, the smallest and largest key in ``rows``, limits which stored keys are read. It pays
        where keys grow with time, as stored files outside the span are then skipped.
        """
        schema, key = TABLES[table]
        if key is None:
            raise ValueError(f"{table} has no key; use append()")
        stored = self.table(table).select(key)
        if span is not None:
            stored = stored.filter(F.col(key).between(*span))
        fresh = rows.filter(F.col(key).isNotNull()).join(stored, key, "left_anti")
        fresh.select(*schema.names).write.insertInto(self.name(table))

    def append_copies(self, table: str, rows: DataFrame, span: tuple | None = None) -> None:
        """Like ``append_new``, for ``rows`` that may hold copies of a row: one of each key is appended.

        Keys that come again, or are stored already, are found first, without the rest of their rows. If they are few, all
        other rows go straight into the table from where they are read, and only copies are dealt out by key and merged.
        Otherwise, or where Spark may not broadcast, all rows are dealt out by key.
        """
        schema, key = TABLES[table]
        rows = rows.filter(F.col(key).isNotNull()).select(*schema.names)
        if self.spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
            return self.append_new(table, first_per_key(rows, key, copies=False), span)
        stored = self.table(table).select(key)
        if span is not None:
            stored = stored.filter(F.col(key).between(*span))
        # A fixed number of shares keeps each of them small: keys are compressed well, and would be joined by their compressed size.
        shares = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        seen = (rows.select(key, F.lit(1).alias("new"), F.lit(0).alias("old")).unionAll(stored.select(key, F.lit(0), F.lit(1)))
                .repartition(shares, key).groupBy(key).agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
                .filter("new > 1 OR new > 0 AND old > 0").select(key, (F.col("old") > 0).alias("held")).persist())
        try:
            if seen.count() > FEW:
                return self.append_new(table, first_per_key(rows, key, copies=False), span)
            single = rows.join(F.broadcast(seen.select(key)), key, "left_anti")
            copies = rows.join(F.broadcast(seen.filter("NOT held").select(key)), key, "left_semi")
            self.append(table, single.unionByName(first_per_key(copies, key, copies=False)))
        finally:
            seen.unpersist()

    def append(self, table: str, rows: DataFrame) -> None:
        """Append every row to a keyless table."""
        schema, _ = TABLES[table]
        rows.select(*schema.names).write.insertInto(self.name(table))

    def replace(self, table: str, rows: DataFrame) -> None:
        """Store exactly ``rows``, which must not come from the table itself. A stopped run is put right by the next one."""
        schema, _ = TABLES[table]
        rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema]).write.insertInto(self.name(table), overwrite=True)

    def row_counts(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLES}
