"""Cleaning a document corpus and packing it for training, stage by stage.

Each stage takes (spark, docs, root) and returns documents again, except the
last, which returns the packed pieces. ``docs`` has the columns doc_id, text,
lang, source and n_chars; ``root`` holds the tables labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.llm.decontamination import contaminated_passages
from sparklens.llm.jaccard_join import similar_groups
from sparklens.llm.line_dedup import drop_boilerplate
from sparklens.llm.packing import pack_documents
from sparklens.llm.toxicity import fit_toxicity, score_toxicity
from sparklens.session import broadcast_up_to, stored
from sparklens.sources.tables import load

#: Ids that are broadcast at most.
BROADCAST = 2_000_000


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """Documents whose doc_id is not in ``ids``; rows without one stay."""
    return docs.join(broadcast_up_to(stored(ids.select("doc_id").distinct(), name), BROADCAST), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, by a model of the labelled ones.

    Without labels every document is as likely toxic as not, and all stay.
    """
    scored = score_toxicity(docs, fit_toxicity(docs, load(spark, root, "labels")), "_toxicity")
    return scored.where("_toxicity <= 0.5").select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the lines that a source repeats on more than a twentieth of its pages."""
    cleaned = drop_boilerplate(docs)
    length = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    Rows that repeat that doc_id stay too, as do texts without words and rows
    without a doc_id.
    """
    groups = similar_groups(docs)
    return _without(docs, groups.where("doc_id != component_id"), "near-copies")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _without(docs, contaminated_passages(docs, load(spark, root, "benchmark")), "contaminated")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into sequences of at most 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    docs = load(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
