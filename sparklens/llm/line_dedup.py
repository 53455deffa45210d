"""Removing the lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.session import stored
from sparklens.sources.tables import load


#: Characters that leave a line blank.
BLANK = " \t\r\f\v"


def boilerplate_lines(docs: DataFrame, host: str = "source", ratio: float = 0.05, least: int = 2) -> DataFrame:
    """Hashes of each host's boilerplate lines: columns ``host`` and ``lines``.

    A line is boilerplate if more than ``ratio`` of the host's pages have it,
    and at least ``least`` pages, so that a small host's own lines stay. A host therefore has at most 1 / ratio times
    the lines of its average page. Lines without a visible character never
    count. Pages without a host form a host of their own. Copies of one text
    count as one page of their host; otherwise a page with many copies would
    make all of its own lines boilerplate.
    """
    site = F.coalesce(F.col(host).cast("string"), F.lit(""))
    visible = F.filter(F.array_distinct(F.split("text", "\n")), lambda line: F.trim(line, F.lit(BLANK)) != "")
    copies = docs.select(site.alias("host"), F.xxhash64("text").alias("page"), F.transform(visible, lambda line: F.xxhash64(line)).alias("lines"))
    pages = copies.groupBy("host", "page").agg(F.first("lines").alias("lines"))
    counts = pages.select("host", F.explode_outer("lines").alias("line")).where("line is not null").groupBy("host", "line").agg(F.count("*").alias("pages"))
    totals = pages.groupBy("host").agg(F.count("*").alias("total"))
    often = counts.where(F.col("pages") >= least).join(totals, "host").where(F.col("pages") > ratio * F.col("total"))
    return often.groupBy("host").agg(F.sort_array(F.collect_list("line")).alias("lines"))


def drop_boilerplate(docs: DataFrame, host: str = "source", ratio: float = 0.05, least: int = 2) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add ``n_removed``, their number.

    All other lines stay as they are and in their order; a null text stays
    null with 0 lines removed. The hosts' lines are stored first, so Spark
    knows their size when it picks the join.
    """
    often = stored(boilerplate_lines(docs, host, ratio, least), "boilerplate")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"))
    lines = F.split("doc.text", "\n")
    kept = F.when(F.col("lines").isNotNull(), F.filter(lines, lambda line: ~F.array_contains("lines", F.xxhash64(line))))
    cleaned = packed.join(often, "host", "left").select("doc", kept.alias("kept"), F.coalesce(F.size(lines) - F.size(kept), F.lit(0)).alias("removed"))
    changed = F.when(F.col("removed") > 0, F.array_join("kept", "\n")).otherwise(F.col("doc.text"))
    return cleaned.select(*[(changed if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns if c != "n_removed"], F.col("removed").alias("n_removed"))


def site_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines on more than a twentieth of their source's distinct pages."""
    return drop_boilerplate(load(spark, root, "documents"))
