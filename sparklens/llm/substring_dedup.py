"""Removing long passages that an earlier document has word for word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.llm.hashing import LARGE_SLICE, Slice, Words, mix, running, slices, spans, words
from sparklens.session import small_batches
from sparklens.sources.tables import load

#: Any two positions have a common shift below the period that takes both to one of these, modulo the period.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)

_PLACES = "doc_id long, place long"
_HASHES_SQL = "hash long, doc_id long, place long, known boolean"
_HASHES = pa.schema([("hash", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64()), ("known", pa.bool_())])

#: A place is the text's 23-bit version followed by the 40-bit number of a word.
_WORD = (1 << 40) - 1


def _new(*columns: np.ndarray) -> np.ndarray:
    """Where a sorted row differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([x[1:] != x[:-1] for x in columns])
    return new


def _smallest(value: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest document with each row's hash; rows are sorted by hash."""
    starts = np.flatnonzero(_new(value))
    size = np.diff(np.append(starts, len(value)))
    return np.repeat(np.minimum.reduceat(doc, starts), size), np.repeat(np.maximum.reduceat(doc, starts), size)


def _ask(value: np.ndarray, doc: np.ndarray, place: np.ndarray, first: bool) -> pa.RecordBatch:
    """What the rest of the corpus must be asked about the hashes of one slice.

    A hash that a text has several times counts at its first place only. Of the
    documents that share a hash, the smallest asks. The others have their
    answer and are passed on as known, under hashes of their own, so a hash has
    few more rows than there are slices of text. Rows keep the order of the
    texts, in which they take the least room.
    """
    order = np.lexsort((place, doc, value))
    order = order[_new(value[order], doc[order], place[order] >> 40)]
    known, asks = np.zeros(len(value), bool), np.zeros(len(value), bool)
    if len(order):
        smallest, largest = _smallest(value[order], doc[order])
        asks[order] = doc[order] == smallest
        known[order] = doc[order] > smallest if first else largest > smallest
    at = np.sort(order)
    value, doc, place, known = value[at], doc[at], place[at], known[at]
    value = np.where(asks[at], value, mix(value ^ mix(doc.astype(np.uint64) + place.astype(np.uint64))))
    return pa.record_batch([pa.array(value.view(np.int64)), pa.array(doc, pa.int64()), pa.array(place, pa.int64()), pa.array(known)], ["hash", "doc_id", "place", "known"])


def _answer(first: bool):
    """Places of hashes that several documents have or, with ``first``, that a smaller document has."""

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, _HASHES)
        if not len(rows):
            return
        value, doc, place, known = (rows.column(i).to_numpy() for i in range(4))
        order = np.argsort(value, kind="stable")
        value, doc, place, known = value[order], doc[order], place[order], known[order]
        smallest, largest = _smallest(value, doc)
        if first:
            hit = known | (doc > smallest)
        else:
            starts = np.flatnonzero(_new(value))
            hit = (largest > smallest) | np.repeat(np.logical_or.reduceat(known, starts), np.diff(np.append(starts, len(value))))
        doc, place = doc[hit], place[hit]
        order = np.lexsort((place, doc))
        yield pa.record_batch([pa.array(doc[order], pa.int64()), pa.array(place[order], pa.int64())], ["doc_id", "place"])

    return answer


def _number(found: Words, doc: np.ndarray, version: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and place of words of a slice."""
    row = found.row[at]
    return doc[row], version[row] << 40 | (at - found.bounds[row])


def _listed(found: Words, places: pa.Array) -> np.ndarray:
    """Words of a slice at the listed numbers of each row."""
    row = np.repeat(np.arange(len(places)), places.value_lengths().fill_null(0).to_numpy())
    return np.sort(found.bounds[row] + places.flatten().to_numpy())


def _anchor_places(found: Words, size: int) -> np.ndarray:
    """Cover positions at which a window of ``size`` words starts."""
    cover, at = np.isin(np.arange(PERIOD), COVER), np.arange(len(found.row))
    return at[cover[(at - found.bounds[found.row]) % PERIOD] & (at + size <= found.bounds[found.row + 1])]


def _anchors(window: int):
    """Hashes of short windows at cover positions only."""
    size = window - PERIOD + 1

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, version = (batch.column(i).to_numpy() for i in range(2))
            for part in slices(batch.column(2), LARGE_SLICE // 2):
                found, rows = words(part), slice(part.first, part.first + part.rows)
                at = _anchor_places(found, size)
                yield _ask(spans(running(found.hash), at, at + size), *_number(found, doc[rows], version[rows], at), first=False)

    return anchors


def _extended(window: int):
    """Hashes of all whole windows that hold an anchor which several documents have."""
    size = window - PERIOD + 1

    def extended(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, version, places = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
            for part in slices(batch.column(2), LARGE_SLICE // 2):
                found, rows = words(part), slice(part.first, part.first + part.rows)
                sums, at = running(found.hash), _anchor_places(found, size)
                value, given = spans(sums, at, at + size), _listed(found, places[rows])
                at = at[np.isin(value, spans(sums, given, given + size))]
                near = np.zeros(len(found.row) + 1, np.int32)
                np.add.at(near, np.maximum(at - PERIOD + 1, found.bounds[found.row[at]]), 1)
                np.add.at(near, at + 1, -1)
                at = np.flatnonzero(np.cumsum(near)[:-1] > 0)
                at = at[at + window <= found.bounds[found.row[at] + 1]]
                yield _ask(spans(sums, at, at + window), *_number(found, doc[rows], version[rows], at), first=True)

    return extended


def _by_text(found: DataFrame) -> DataFrame:
    """One row for each text, with its places as word numbers."""
    version, word = F.shiftright("place", 40), F.col("place").bitwiseAND(F.lit(_WORD)).cast("int")
    return found.groupBy("doc_id", version.alias("version")).agg(F.collect_list(word).alias("places"))


def repeated_windows(texts: DataFrame, window: int = 50) -> DataFrame:
    """Places where a window of words starts that a smaller document also has.

    ``texts`` has doc_id, version (both not null) and text. Any two equal
    windows have a cover position in common, at which both have the same
    anchor, a shorter window. So only anchors are compared at first, and whole
    windows just around those that several documents have. Returns doc_id,
    version and places, a list of word numbers. If a text has a window several
    times, the list names one of its places.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchors = texts.select("doc_id", "version", "text").mapInArrow(_anchors(window), _HASHES_SQL)
    live = _by_text(anchors.repartition(parts, "hash").mapInArrow(_answer(first=False), _PLACES))
    whole = texts.join(live, ["doc_id", "version"]).select("doc_id", "version", "text", "places").mapInArrow(_extended(window), _HASHES_SQL)
    return _by_text(whole.repartition(parts, "hash").mapInArrow(_answer(first=True), _PLACES))


def _covered(part: Slice, starts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether each word of a slice lies in a listed window or an equal one of its text; each row's first word."""
    found = words(part)
    change = np.zeros(len(found.row) + 1, np.int32)
    given = _listed(found, starts)
    if len(given):
        sums, at = running(found.hash), np.arange(len(found.row))
        at = at[at + window <= found.bounds[found.row + 1]]
        own = lambda at: mix(spans(sums, at, at + window) ^ mix(found.row[at].astype(np.uint64) + np.uint64(1)))
        at = at[np.isin(own(at), own(given))]
        change[at] = 1
        change[at + window] -= 1
    return np.cumsum(change)[:-1] > 0, found.bounds


def _cut(window: int):
    @F.arrow_udf("struct<text: string, n_words: long, n_removed: long>")
    def cut(text: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for part in slices(text, LARGE_SLICE // 2):
            rows = slice(part.first, part.first + part.rows)
            covered, bounds = _covered(part, places[rows], window)
            for content, a, b in zip(text[rows].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                kept = (content or "").encode().split()
                if covered[a:b].any():
                    kept = [kept[i] for i in np.flatnonzero(~covered[a:b])]
                out.append({"text": b" ".join(kept).decode(), "n_words": b - a, "n_removed": b - a - len(kept)})
        return pa.array(out, pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))

    return cut


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove each word that lies in a passage of ``window`` words which an earlier document has.

    Earlier means a smaller doc_id; rows without one come last, and rows with
    the same one don't affect each other. Words are runs without white space.
    The input decides, not what is left of it. Returns doc_id, text (the kept
    words joined by one space; null becomes empty), n_words and n_removed.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(
        F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"),
        F.xxhash64("text").bitwiseAND(F.lit((1 << 23) - 1)).alias("version"),
        "text",
    )
    joined = texts.join(repeated_windows(texts, window), ["doc_id", "version"], "left")
    kept = joined.select(F.nullif("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), _cut(window)("text", "places").alias("kept"))
    return kept.select("doc_id", "kept.text", "kept.n_words", "kept.n_removed")


def document_substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and a digest of what each document keeps without passages of earlier ones."""
    kept = drop_repeated_passages(load(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
