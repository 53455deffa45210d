"""Finding benchmark passages in documents, with SQL functions only.

Windows as long as a benchmark item get a SimHash. Its blocks look up the
items of that length within a Hamming radius, and the exact weighted
similarity of five-word shingles decides.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.session import broadcast_up_to, stored
from sparklens.sources.tables import load

SHINGLE = 5

#: A fingerprint has 64 bits in 8 blocks; within RADIUS bits, one block differs in two bits at most.
BLOCKS, RADIUS = 8, 23

#: Document ids that are broadcast at most.
BROADCAST = 2_000_000


def _shingled(rows: DataFrame, key: str) -> DataFrame:
    """Columns ``key`` and shingles: hashes of all five-word runs, ignoring case and punctuation.

    One to four words are one shingle together. ``key`` becomes the id and a
    hash of the text, so that different texts under one id stay apart.
    Every step has a projection of its own; merged, they would compute the
    words anew for every shingle.
    """
    keyed = F.struct(F.col(key).alias("id"), F.xxhash64("text").alias("text")).alias(key)
    words = rows.select(keyed, F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+").alias("words"))
    hashed = words.select(key, F.transform(F.filter("words", lambda w: w != ""), lambda w: F.xxhash64(w)).alias("words"))
    run = lambda w, i: F.xxhash64(w, *[F.get("words", i + k) for k in range(1, SHINGLE)])
    size = F.greatest(F.size("words") - SHINGLE + 1, F.least(F.size("words"), F.lit(1)))
    runs = hashed.select(key, F.transform("words", run).alias("runs"), size.alias("size"), F.size("words").alias("n_words"))
    return runs.select(key, "n_words", F.slice("runs", F.lit(1), F.col("size")).alias("shingles"))


def _simhash(rows: DataFrame, key: list[str]) -> DataFrame:
    """Fingerprint and total weight of each key's shingles (columns shingle, weight).

    Shingles vote with the root of their weight. The angle between two sets
    then depends on their weighted similarity alone: at 0.8, however the
    weights are spread, 10 of 64 bits differ on average.
    """
    vote = F.round(F.sqrt("weight") * 1024).cast("long")
    bit = lambda i: F.sum(F.when(F.getbit("shingle", F.lit(i)) == 1, F.col("vote")).otherwise(-F.col("vote")))
    sums = rows.withColumn("vote", vote).groupBy(*key).agg(F.sum("weight").alias("total"), *[bit(i).alias(f"_{i}") for i in range(64)])
    mark = lambda i: F.when(F.col(f"_{i}") > 0, F.lit((1 << i) - (1 << 64 if i == 63 else 0))).otherwise(F.lit(0).cast("long"))
    return sums.select(*key, "total", reduce(lambda a, b: a.bitwiseOR(b), [mark(i) for i in range(64)]).alias("print"))


def _blocks(values: list[int]) -> Column:
    """Rows (block, value) of a fingerprint: each of its blocks with the bits of each of ``values`` flipped."""
    block = lambda i: F.shiftrightunsigned("print", 8 * i).bitwiseAND(F.lit(255))
    flipped = lambda i: F.transform(F.array(*map(F.lit, values)), lambda v: F.struct(F.lit(i).alias("block"), block(i).bitwiseXOR(v.cast("long")).alias("value")))
    return F.explode(F.flatten(F.array(*[flipped(i) for i in range(BLOCKS)])))


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Benchmark items that documents contain: doc_id, item_id, first_word, n_words, similarity.

    Of all windows as long as the item, the most similar is returned if its
    weighted Jaccard similarity is ``similarity`` or more; of equally similar
    ones, the first. Where a text ends inside a window, the part before its end
    is compared; ``n_words`` is the item's length. A shingle weighs the more,
    the fewer items have it. An item of one to four words is found only where it is a whole text. Null
    texts, texts without words and rows without an id match nothing. Different
    texts under one id are searched each by itself, and the best match for each
    pair of ids is returned once.

    Every fingerprint within ``RADIUS`` bits of an item's is compared exactly.
    At a similarity of 0.8 a window lies outside it about once in 50,000 times;
    very short items, whose bits depend on few shingles, a little more often.

    Only windows that have a shingle in common with the item at its place are
    fingerprinted; others that match share one at a shifted place, and the
    window at the right place is among those. The benchmark is stored, so
    Spark knows its size when it plans the lookups.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = _shingled(benchmark.where("item_id is not null").select("item_id", "text").distinct(), "item_id")
    items = items.select("item_id", "n_words", F.size("shingles").alias("size"), F.posexplode_outer("shingles").alias("at", "shingle")).where("shingle is not null")
    unknown = math.log1p(items.select("item_id").distinct().count())
    weights = items.groupBy("shingle").agg(F.count_distinct("item_id").alias("n"))
    weights = weights.select("shingle", F.log1p(F.expr(f"{math.expm1(unknown)} / n")).alias("weight"))
    items = stored(items.join(weights, "shingle"), "benchmark-shingles")
    weights = items.select("shingle", "weight").distinct()

    # places where an item of some size may begin
    starts = items.groupBy("shingle").agg(F.collect_set(F.struct("size", "at")).alias("starts"))
    exploded = _shingled(docs, "doc_id").select("doc_id", F.posexplode_outer("shingles").alias("place", "shingle"))
    hits = exploded.join(stored(starts, "benchmark-places"), "shingle").select("doc_id", "place", F.explode("starts").alias("s"))
    windows = hits.select("doc_id", F.greatest(F.col("place") - F.col("s.at"), F.lit(0)).alias("start"), F.col("s.size").alias("size")).distinct()
    windows = stored(windows, "windows")

    # the weighted shingles of these windows
    hit = stored(windows.select("doc_id.id").distinct().withColumnRenamed("id", "doc_id"), "window-documents")
    texts = _shingled(docs.join(broadcast_up_to(hit, BROADCAST), "doc_id"), "doc_id")
    key = ["doc_id", "start", "size"]
    inside = texts.join(windows, "doc_id").select(*key, F.array_distinct(F.slice("shingles", F.col("start") + 1, F.col("size"))).alias("shingles"))
    inside = inside.distinct().select(*key, F.explode_outer("shingles").alias("shingle")).join(weights, "shingle", "left")
    inside = stored(inside.select(*key, "shingle", F.coalesce("weight", F.lit(unknown)).alias("weight")), "window-shingles")

    # items whose fingerprints are near
    known = items.select("item_id", "size", "n_words", "shingle", "weight").distinct()
    item = _simhash(known, ["item_id", "size", "n_words"]).withColumnsRenamed({"total": "item_total", "print": "item_print"})
    flips = [v for v in range(256) if v.bit_count() <= RADIUS // BLOCKS]
    of_items = stored(item.withColumn("print", F.col("item_print")).select("*", _blocks(flips).alias("in")).select(*item.columns, "in.*"), "benchmark-blocks")
    of_windows = _simhash(inside, key).select("*", _blocks([0]).alias("in")).select(*key, "total", "print", "in.*")
    near = of_windows.join(of_items, ["size", "block", "value"]).where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    near = near.select(*key, "total", "item_id", "item_total", "n_words").distinct()

    # exact similarity of what is left
    shared = near.join(inside.select(*key, "shingle"), key).join(known.select("item_id", "shingle", "weight"), ["item_id", "shingle"])
    both = shared.groupBy(*key, "item_id", "n_words", "total", "item_total").agg(F.sum("weight").alias("both"))
    alike = both.withColumn("similarity", F.col("both") / (F.col("total") + F.col("item_total") - F.col("both"))).where(F.col("similarity") >= similarity - 1e-9)
    best = alike.groupBy(F.col("doc_id.id").alias("doc_id"), F.col("item_id.id").alias("item_id")).agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n_words")).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.before")).alias("first_word"), "best.n_words", "best.similarity")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return contaminated_passages(load(spark, root, "documents"), load(spark, root, "benchmark"))
