"""Mixing the documents of several sources to target weights.

Every source gets a budget of words. A source whose budget exceeds its size is
taken whole as often as it fits; what remains of the budget goes to documents
drawn without replacement, better ones likelier. The draw gives each document
an exponential key divided by its weight and takes documents in the order of
their keys, so it is one sorted prefix and needs no rounds of rejection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklens.session import broadcast_up_to, stored
from sparklens.sources.tables import load

#: Documents of a source that are sorted together, on average.
TOGETHER = 4096

#: Sources that are broadcast at most.
SOURCES = 2_000_000

#: Fills after the first one. Each leaves less room than the document at which it ends.
FILLS = 4


def count_words(text: str = "text") -> Column:
    """Number of runs without white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def letter_share(text: str = "text") -> Column:
    """Share of letters among the characters, from 0.1 to 1: a plain measure of prose against junk."""
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    return F.greatest(F.coalesce(F.try_divide(letters, F.length(text)), F.lit(0.0)), F.lit(0.1))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Share the sum of all sizes among the sources: adds the column ``target``.

    ``sizes`` has a row for each source: source and source_size. The sources,
    by code point with null last, have the given weights in turn. No target
    exceeds ``most`` times its source's size; what lies above is shared by
    weight among the others, until none is above. A source's limit over its
    weight says when it is reached, so one pass in that order finds the common
    level of all others.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(named) - 1) % len(weights) + 1)
    rows = sizes.withColumn("_weight", weight).withColumn("_limit", most * F.col("source_size"))
    reached = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, after = reached.rowsBetween(Window.unboundedPreceding, -1), reached.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    free = F.sum("source_size").over(every) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    rows = rows.withColumn("_level", free / F.sum("_weight").over(after)).withColumn("_place", F.row_number().over(reached))
    fits = F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.struct("_place", "_level"))
    level = F.min(fits).over(every).getField("_level")
    return rows.withColumn("target", F.least("_limit", level * F.col("_weight"))).select("source", "source_size", "target")


def _fill(rows: DataFrame) -> DataFrame:
    """Add documents in the order of their keys while they fit their source's budget.

    Documents are grouped by ranges of keys. The ranges' sums say where the
    budget ends, and only that range is sorted. So a source of any size is
    never brought together. A document larger than what is left is passed over.
    """
    left = rows.groupBy("source").agg((F.first("budget") - F.coalesce(F.sum(F.when(F.col("chosen"), F.col("size"))), F.lit(0))).alias("left"))
    left = broadcast_up_to(stored(left.where("left > 0").withColumnRenamed("source", "_source"), "budgets"), SOURCES)
    open_ = rows.join(left, F.col("source").eqNullSafe(F.col("_source"))).where("not chosen and size > 0 and size <= left")

    sums = open_.groupBy("_source", "range", "left").agg(F.sum("size").alias("sum"))
    in_order = Window.partitionBy("_source").orderBy("range")
    sums = sums.withColumn("before", F.sum("sum").over(in_order) - F.col("sum"))
    ends = sums.where("before <= left").groupBy("_source", "left").agg(F.max(F.struct("range", "before")).alias("end"))
    ends = broadcast_up_to(stored(ends.select("_source", "left", "end.*").withColumnRenamed("range", "_end"), "ends"), SOURCES)

    placed = rows.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn("_open", F.expr("not chosen and size > 0 and size <= left"))
    last = F.coalesce(F.expr("_open and range = _end"), F.lit(False))
    below = placed.where(~last).withColumn("chosen", F.col("chosen") | F.coalesce(F.expr("_open and range < _end"), F.lit(False)))
    by_key = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    within = placed.where(last).withColumn("chosen", F.col("before") + F.sum("size").over(by_key) <= F.col("left"))
    return below.select(rows.columns).unionByName(within.select(rows.columns))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0, quality: Column | None = None) -> DataFrame:
    """Choose how many words of each document a mix takes.

    ``docs`` has doc_id, text and source; ``quality`` is a positive weight, by
    default :func:`letter_share`. Returns doc_id, size (words), source_size,
    target (both of its source) and taken: the size times the number of times
    the document is in the mix, at most ``most`` times rounded up. Documents
    are taken whole, so a source's sum can stay below its target by a few words,
    or by less than its smallest document left out. The same rows always give the same mix.

    Texts that are null or without words have size 0 and are never taken. Rows
    without a source form a source. Repeated rows count one by one.
    """
    weight = letter_share() if quality is None else quality
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit("mix")), 11) + F.lit(0.5)) / float(1 << 53)
    sized = docs.select("doc_id", "source", count_words().alias("size"), weight.cast("double").alias("weight"), chance.alias("chance"))
    sized = stored(sized, "sizes")
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("weight").alias("_mean"), F.ceil(F.count("*") / TOGETHER).alias("_ranges"))
    sums = stored(sums, "source-sizes")
    targets = source_targets(sums.select("source", "source_size"), weights, most).withColumnRenamed("source", "_target")
    targets = sums.join(targets.drop("source_size"), F.col("source").eqNullSafe(F.col("_target"))).drop("_target").withColumnRenamed("source", "_source")
    targets = stored(targets, "targets")

    key = -F.ln("chance") / F.col("weight")
    spread = F.floor((1 - F.exp(-F.col("key") * F.col("_mean"))) * F.col("_ranges"))  # keys are nearly even on this scale
    words = F.round("target").cast("long")
    rows = sized.join(broadcast_up_to(targets, SOURCES), F.col("source").eqNullSafe(F.col("_source"))).withColumn("key", key)
    rows = rows.select(
        "doc_id", "source", "size", "source_size", "target", "key", spread.alias("range"),
        F.coalesce(F.try_divide(words, "source_size"), F.lit(0)).cast("long").alias("epochs"),
        F.coalesce(F.when(F.col("source_size") > 0, words % F.col("source_size")), F.lit(0)).alias("budget"),
        F.lit(False).alias("chosen"),
    )
    for _ in range(1 + FILLS):
        rows = stored(_fill(rows), "mix")
    taken = F.col("size") * (F.col("epochs") + F.col("chosen").cast("long"))
    return rows.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document a mix takes whose sources weigh 1, 2, 3, 1, 2, 3 and so on."""
    return mix_sources(load(spark, root, "documents"))
