"""Document fingerprints by winnowing, and how alike two fingerprints are."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sparklens.llm.hashing import running, slices, spans
from sparklens.session import small_batches
from sparklens.sources.tables import load

#: Bytes hashed together, and hashes of which the smallest is kept.
GRAM, WINDOW = 12, 32

_ENTRY = np.dtype([("step", "<u2"), ("hash", "<u4")])


def _smallest(keys: np.ndarray, window: int) -> np.ndarray:
    """Minimum of every ``window`` neighbours."""
    span = 1
    while 2 * span <= window:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    rest = window - span
    return np.minimum(keys[: len(keys) - rest], keys[rest:]) if rest else keys


def winnow(texts: pa.Array, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, byte position and 32-bit hash of every selected gram.

    Of each ``window`` neighbouring grams the one with the smallest hash is
    selected, the rightmost if several tie. Two texts that share a passage of
    ``gram + window - 1`` bytes therefore share a selected gram. A text with
    fewer grams keeps its smallest, one shorter than a gram is one gram, and an
    empty or null text has none.
    """
    rows, places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
    for part in slices(texts):
        n, size = len(part.data), np.diff(part.offsets)
        if not n:
            continue
        start = np.arange(n)
        keys = spans(running(part.data.astype(np.uint64) + np.uint64(1)), start, np.minimum(start + gram, n)) >> np.uint64(32) << np.uint64(32)
        keys |= np.uint64(0xFFFFFFFF) - start.astype(np.uint64)
        row = np.repeat(np.arange(part.rows), size)
        last = np.maximum(part.offsets[1:] - gram - window + 1, part.offsets[:-1])  # where a text's last window starts
        low = _smallest(keys, window) if n >= window else keys[:0]
        full = size >= gram + window - 1
        at = start[: len(low)]
        chosen = np.unique(low[full[row[at]] & (at <= last[row[at]])])
        short = np.flatnonzero((size >= gram) & ~full)
        if len(short):
            edges = np.column_stack([part.offsets[short], part.offsets[short + 1] - gram + 1]).ravel()
            chosen = np.append(chosen, np.minimum.reduceat(np.append(keys, keys[-1:]), edges)[::2])
        place = (np.uint64(0xFFFFFFFF) - (chosen & np.uint64(0xFFFFFFFF))).astype(np.int64)
        value = (chosen >> np.uint64(32)).astype(np.uint32)
        tiny = np.flatnonzero((size > 0) & (size < gram))
        if len(tiny):
            whole = spans(running(part.data.astype(np.uint64) + np.uint64(1)), part.offsets[tiny], part.offsets[tiny + 1])
            place, value = np.append(place, part.offsets[tiny]), np.append(value, (whole >> np.uint64(32)).astype(np.uint32))
        order = np.argsort(place)
        place, value = place[order], value[order]
        rows.append(row[place] + part.first)
        places.append(place - part.offsets[row[place]])
        hashes.append(value)
    return np.concatenate(rows), np.concatenate(places), np.concatenate(hashes)


def written(count: int, row: np.ndarray, place: np.ndarray, value: np.ndarray) -> list[str]:
    """Fingerprints as text: base64 of, for each gram, its distance from the last one and its hash."""
    entries = np.zeros(len(row), _ENTRY)
    entries["step"] = np.where(np.append(True, row[1:] != row[:-1])[: len(row)], place, np.diff(place, prepend=0))
    entries["hash"] = value
    at = np.searchsorted(row, np.arange(count + 1))
    return [base64.b64encode(entries[a:b].tobytes()).decode("ascii") for a, b in zip(at[:-1], at[1:], strict=True)]


def read_fingerprint(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions and hashes of a written fingerprint."""
    entries = np.frombuffer(base64.b64decode(text), _ENTRY)
    return np.cumsum(entries["step"].astype(np.int64)), entries["hash"]


def _sets(row: np.ndarray, value: np.ndarray) -> np.ndarray:
    return np.unique(row.astype(np.uint64) << np.uint64(32) | value)


def _likeness(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shared hashes over all hashes, row by row; two empty fingerprints are alike."""
    size = lambda x: np.bincount((x >> np.uint64(32)).astype(np.int64), minlength=count)[:count]
    both = size(np.intersect1d(a, b, assume_unique=True))
    total = size(a) + size(b) - both
    return np.where(total > 0, both / np.maximum(total, 1), 1.0)


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """A text's written fingerprint; null and empty texts have an empty one."""
    return pa.array(written(len(text), *winnow(text)), pa.string())


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document of a sorted partition with its edited text and with the next one."""
    carried: list[tuple] = []
    for batch in batches:
        rows = carried + list(zip(batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()], batch.column(2).to_pylist(), strict=True))
        carried, count = rows[-1:], len(rows) - 1
        ids, texts, guests = ([r[i] for r in rows] for i in range(3))
        edited = [t[: len(t) - len(t) // 2] + after[: len(t) // 2] for t, after in zip(texts[:-1], texts[1:], strict=True)]
        row, place, value = winnow(pa.array(texts, pa.large_string()))
        mine, change = row < count, winnow(pa.array(edited, pa.large_string()))
        own, after = _sets(row[mine], value[mine]), _sets(row[row > 0] - 1, value[row > 0])
        columns = [
            ids[:-1], [len(t) for t in texts[:-1]], [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            written(count, row[mine], place[mine], value[mine]), written(count, *change),
            _likeness(count, own, _sets(change[0], change[2])), _likeness(count, own, after),
        ]
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names).filter(pa.array([not g for g in guests[:-1]], pa.bool_()))


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, its edited text, and compare it with the next document.

    The order is by descending doc_id (rows without one last, ties by text);
    after the last document comes the first. The edited text has the last half
    of its code points, rounded down, replaced by as many from the start of the
    next document, or by all of a shorter one. A null text is empty.

    Texts are shuffled once, by ranges of doc_id. Each range also gets a copy
    of the next range's first document, so no task needs another's rows.
    """
    spark = docs.sparkSession
    small_batches(spark)
    docs = docs.select("doc_id", "text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.unique(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []).astype(np.int64)

    @F.arrow_udf("int")
    def part(doc_id: pa.Array) -> pa.Array:
        at = len(bounds) - np.searchsorted(bounds, doc_id.fill_null(0).to_numpy(zero_copy_only=False), "right")
        return pa.array(np.where(doc_id.is_null().to_numpy(zero_copy_only=False), len(bounds), at), pa.int32())

    dealt = docs.withColumn("part", part("doc_id"))
    heads = sorted((r["part"], r["head"]) for r in dealt.select("part", "doc_id").groupBy("part").agg(F.max("doc_id").alias("head")).collect())
    if not heads:
        heads = [(0, None)]
    before = [(heads[i - 1][0], head) for i, (_, head) in enumerate(heads)]
    heads_table = spark.createDataFrame(before, "part int, head long")
    guests = docs.join(F.broadcast(heads_table), F.col("doc_id").eqNullSafe(F.col("head"))).select("doc_id", "text", "part", F.lit(True).alias("guest"))
    rows = dealt.select("doc_id", "text", "part", F.lit(False).alias("guest")).unionAll(guests)
    rows = rows.repartitionById(len(bounds) + 1, "part").sortWithinPartitions("guest", F.desc_nulls_last("doc_id"), "text")
    return rows.select("doc_id", "text", "guest").mapInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_edits(load(spark, root, "documents"))
