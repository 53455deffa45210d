"""Loading the Parquet tables the jobs read.

Several jobs depend on *table order*: "the row latest in table order wins".
Spark has no implicit row order, so :func:`load_ordered` exposes the file
position of every row through Parquet's hidden ``_metadata`` columns.
The pair (file name, row index) is stable across re-reads, independent of
partitioning, and costs nothing to read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_FILE = "_file"
ORDER_ROW = "_row"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def load_ordered(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with its table-order columns ``_file`` and ``_row``."""
    df = load(spark, root, name)
    return with_table_order(df)


def with_table_order(df: DataFrame) -> DataFrame:
    """Append ``_file`` and ``_row`` (file position) to a Parquet scan."""
    return df.select(
        "*",
        F.col("_metadata.file_name").alias(ORDER_FILE),
        F.col("_metadata.row_index").alias(ORDER_ROW),
    )


def table_order() -> Column:
    """A sortable struct that orders rows as they are stored."""
    return F.struct(F.col(ORDER_FILE), F.col(ORDER_ROW))


def drop_order(df: DataFrame) -> DataFrame:
    return df.drop(ORDER_FILE, ORDER_ROW)
