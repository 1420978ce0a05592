"""Reading the raw exports stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_ORDER = "_file_order"


def table_path(root: str, name: str) -> str:
    """Where a raw table lives below a data folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, file_order: bool = False) -> DataFrame:
    """Read one raw table.

    With ``file_order``, a ``_file_order`` struct of (file path, row index in the file) is added. It
    orders rows as the export wrote them, which decides which of two rows with one key came first,
    and it stays correct however Spark splits the files into partitions.
    """
    df = spark.read.parquet(table_path(root, name))
    if file_order:
        df = df.select("*", F.struct(F.col("_metadata.file_path").alias("file"),
                                     F.col("_metadata.row_index").alias("row")).alias(FILE_ORDER))
    return df
