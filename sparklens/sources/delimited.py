"""Delimited text files: headed, headerless and fixed-schema reads; CSV writes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "_corrupt_record"


def read_delimited(spark: SparkSession, path: str, sep: str = ",", quote: str | None = '"',
                   schema: StructType | str | None = None, header: bool = True,
                   rename: Mapping[str, str] | None = None, multiline: bool = False) -> DataFrame:
    """Read a delimited file with a header row.

    ``quote=None`` disables quoting (every quote character is data). Names
    with spaces can be mapped to plain names through ``rename``. Without a
    schema the types are inferred, which costs an extra pass over the file.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("multiLine", multiline)
    reader = reader.option("quote", quote if quote is not None else "\u0000")
    if quote is not None:
        reader = reader.option("escape", quote)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    if rename:
        df = df.withColumnsRenamed({k: v for k, v in rename.items() if k in df.columns})
    return df


def read_headerless(spark: SparkSession, path: str, names: Sequence[str], sep: str = ",") -> DataFrame:
    """Read a file without a header and name its columns; widths must agree."""
    df = spark.read.option("header", False).option("sep", sep).option("inferSchema", True).csv(path)
    if len(df.columns) != len(names):
        raise ValueError(f"{path}: {len(df.columns)} columns, {len(names)} names")
    return df.toDF(*names)


def read_typed(spark: SparkSession, path: str, schema: StructType, widths: Mapping[str, int] | None = None,
               sep: str = ",", header: bool = True) -> DataFrame:
    """Read with declared types, cut text to declared widths, flag bad rows.

    Rows whose fields do not parse keep their raw text in ``_corrupt_record``
    and a ``parse_error`` flag instead of failing the job. Short rows are
    padded with nulls.
    """
    full = StructType(list(schema.fields) + [StructField(CORRUPT, StringType(), True)])
    df = (spark.read.option("header", header).option("sep", sep).option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", CORRUPT).schema(full).csv(path))
    # Spark parses only the columns that a query uses; the second term, never true, uses all
    unused = F.pmod(F.hash(*[F.col(f"`{f.name}`") for f in schema.fields]), F.lit(1)) > 0
    df = df.withColumn("parse_error", F.col(CORRUPT).isNotNull() | unused)
    if widths:
        df = df.withColumns({c: F.substring(c, 1, w) for c, w in widths.items()})
    return df


def write_csv(df: DataFrame, path: str) -> None:
    """Write with a header, replacing what is at ``path``."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a result as Parquet, optionally partitioned for later pruning."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
