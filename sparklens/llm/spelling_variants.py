"""Grouping the spelling variants of words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Such words agree in the whole first or the whole second half of the
shorter one, so only words with an equal half are compared. Among those, a
bitset for each position and letter says which words have it there. Following
a word's letters through the bitsets moves two kinds of sets along at once:
the words without an error so far, and those with one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklens.session import stored

#: Words with an equal half that are compared at once.
TOGETHER = 8192

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_NEAR = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])


def letter_runs(text: str = "text", least: int = 7) -> Column:
    """The longest runs of Latin letters with at least ``least`` of them; only A-Z becomes lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, _UPPER, _LOWER))


def near_words(words: list[str], asks: list[bool], held: list[bool], length: int, head: bool) -> Iterator[tuple[int, int]]:
    """Pairs (i, j) of near words, i of the given length and j as long or longer by one.

    All words have the same first half (``head``) or second half of ``length``.
    Pairs that agree in both are given for the first only. i asks, j is held.
    """
    half = length // 2
    span = range(half, length) if head else range(half)
    have: dict[tuple[int, str], int] = defaultdict(int)
    every = longer = 0
    for j, word in enumerate(words):
        if held[j]:
            bit = 1 << j
            every |= bit
            if len(word) > length:
                longer |= bit
            for i in (*span, span.stop):
                if i < len(word):
                    have[i, word[i]] |= bit
    for i, word in enumerate(words):
        if not asks[i] or len(word) > length:
            continue
        exact, replaced, inserted = every, 0, 0
        for k in span:
            here = have.get((k, word[k]), 0)
            inserted = (inserted | exact) & have.get((k + 1, word[k]), 0)
            same = exact & here
            replaced = replaced & here | exact ^ same
            exact = same
        found = replaced & ~longer | ((inserted | exact) if head else inserted & ~exact) & longer
        while found:
            low = found & -found
            yield i, low.bit_length() - 1
            found ^= low


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each group; a group's rows follow each other."""
    group: list[tuple] = []
    out: list[tuple[str, str, int]] = []

    def close() -> None:
        if len(group) > 1:
            _, length, head, words, counts, asks, held = zip(*group, strict=True)
            for i, j in near_words(words, asks, held, length[0], head[0]):
                out.append((words[i], words[j], counts[j]))
                if len(words[j]) > length[0]:
                    out.append((words[j], words[i], counts[i]))
        group.clear()

    for batch in batches:
        for row in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            if group and group[0][:3] != row[:3]:
                close()
            group.append(row)
        if out:
            yield pa.record_batch([pa.array(x) for x in zip(*out, strict=True)], schema=_NEAR)
            out.clear()
    close()
    if out:
        yield pa.record_batch([pa.array(x) for x in zip(*out, strict=True)], schema=_NEAR)


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of near words, both ways: word, near and near_n, the count of ``near``.

    ``words`` has distinct words with their count n. A word stands in the group
    of each half of its own length and, as the longer word of a pair, of each
    half of the length below. Groups with many words are dealt into cells of
    those that ask and those that are held, so every pair meets in one cell.
    """
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    halves = [
        F.expr(f"struct(int({length}) as length, {head} as head, {part} as part)")
        for length in ("length(word)", "(length(word) - 1)")
        for head, part in (("true", f"left(word, int({length} div 2))"), ("false", f"right(word, int({length} - {length} div 2))"))
    ]
    rows = words.select("word", "n", F.explode(F.array(*halves)).alias("half")).select("half.*", "word", "n").where("length > 0")
    group = ["length", "head", "part"]
    many = rows.groupBy(group).agg(F.count("*").alias("_words")).where(F.col("_words") > TOGETHER)
    rows = rows.join(stored(many, "large-groups"), group, "left")
    deals = F.coalesce(F.ceil(F.col("_words") / TOGETHER), F.lit(1)).cast("int")
    rows = rows.withColumn("_deals", deals).withColumn("_own", F.pmod(F.xxhash64("word"), "_deals").cast("int"))
    cells = F.expr(
        "if(_deals = 1, array(struct(0 as a, 0 as b, true as asks, true as held)), flatten(transform(sequence(0, _deals - 1), x -> "
        "if(x = _own, array(struct(x as a, x as b, true as asks, true as held)), array(struct(_own as a, x as b, true as asks, false as held), struct(x as a, _own as b, false as asks, true as held))))))"
    )
    rows = rows.withColumn("_cell", F.explode(cells)).withColumn("cell", F.xxhash64(*group, "_cell.a", "_cell.b"))
    rows = rows.repartition(parts, "cell").sortWithinPartitions("cell", "part")
    return rows.select("cell", "length", "head", "word", "n", "_cell.asks", "_cell.held").mapInArrow(_compare, "word string, near string, near_n long")


def spelling_forms(words: DataFrame, times: int = 10) -> DataFrame:
    """The likely intended form of every word.

    ``words`` has distinct words and their count n; null and empty words are
    left out. A word's form is its most frequent near word (ties: the first by
    code point) if that occurs at least ``times`` times as often, else null.
    Its root is where following the forms ends; a word without a form is its
    own. Returns word, form, root, n, n_near (number of near words) and form_n.
    """
    words = stored(words.where("word != ''").select("word", "n"), "words")
    best = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    found = words.join(best, "word", "left")
    is_form = -F.col("best.n") >= times * F.col("n")
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n"),
    )
    found = stored(found, "forms")

    # each round doubles the steps that a root is ahead; counts grow on the way, so there are few
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = further.select("word", "root")
        if not further.where("moved").head(1):
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
