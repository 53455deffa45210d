"""Packing tokenized documents into training sequences of a fixed capacity."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklens.llm.tokenizer import default_vocabulary, encoding
from sparklens.session import small_batches, stored
from sparklens.sources.tables import load


@dataclass
class Plan:
    """Where pieces go: the pieces of one length, by rank, in runs.

    The piece of rank ``first[i] + k`` of a length goes into sequence
    ``sequence[i] + k // each[i]`` at ``offset[i] + (k % each[i]) * length``.
    ``key`` is length * 2**48 + first, ascending.
    """

    key: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    each: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = length.astype(np.int64) * (1 << 48) + rank
        i = np.searchsorted(self.key, wanted, "right") - 1
        k = wanted - self.key[i]
        return self.sequence[i] + k // self.each[i], self.offset[i] + k % self.each[i] * length


@dataclass
class _Filling:
    """Open sequences by the room left in them, as runs of numbers."""

    capacity: int
    sequences: int = 0
    room: dict[int, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))
    runs: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    used: dict[int, int] = field(default_factory=lambda: defaultdict(int))

    def put(self, length: int, count: int, first: int, room: int, each: int) -> None:
        """Put ``count`` pieces into sequences from ``first`` on, ``each`` into one."""
        self.runs.append((length, self.used[length], first, self.capacity - room, each))
        self.used[length] += count
        full, rest = divmod(count, each)
        if full:
            self.room[room - each * length].append((first, full))
        if rest:
            self.room[room - rest * length].append((first + full, 1))

    def fill(self, length: int, count: int, room: int) -> int:
        """Put up to ``count`` pieces into open sequences with that room; how many went."""
        each, left = room // length, count
        while left and self.room[room]:
            first, n = self.room[room].pop()
            take = min(n, -(-left // each))
            if take < n:
                self.room[room].append((first + take, n - take))
            put = min(left, take * each)
            self.put(length, put, first, room, each)
            left -= put
        return count - left

    def open(self, length: int, count: int, each: int) -> None:
        first, self.sequences = self.sequences, self.sequences - (-count // each)
        self.put(length, count, first, self.capacity, each)


def plan_packing(counts: dict[int, int], capacity: int) -> Plan:
    """Plan from the number of pieces of each length (1 to ``capacity``).

    Pieces above a third of the capacity go at most two into a sequence: from
    the longest down, each takes the longest partner that still fits. The
    others, longest first, go where they leave the least room. The work and
    the plan depend on the number of lengths, not of pieces.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    filling = _Filling(capacity)
    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        for partner in large:
            if partner > length or not left[length] or length + partner > capacity:
                continue
            pairs = left[length] // 2 if partner == length else min(left[length], left[partner])
            if not pairs:
                continue
            first = filling.sequences
            filling.sequences += pairs
            if partner == length:
                filling.put(length, 2 * pairs, first, capacity, 2)
            else:
                filling.runs.append((length, filling.used[length], first, 0, 1))
                filling.used[length] += pairs
                filling.put(partner, pairs, first, capacity - length, 1)
                left[partner] -= pairs
            left[length] -= pairs * (1 + (partner == length))
        if left[length]:
            filling.open(length, left[length], 1)
            left[length] = 0
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        count = left[length]
        while count:
            room = min((r for r, open_ in filling.room.items() if r >= length and open_), default=0)
            if not room:
                filling.open(length, count, capacity // length)
                break
            count -= filling.fill(length, count, room)
    runs = np.array(sorted(filling.runs), np.int64).reshape(-1, 5)
    return Plan(runs[:, 0] * (1 << 48) + runs[:, 1], runs[:, 2], runs[:, 3], runs[:, 4], filling.sequences)


def _pieces(vocabulary: str, capacity: int, end: int):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task, seen = encoding(vocabulary), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(tokens.encode_to_numpy(text.as_py() or "", allowed_special="all"), end).astype("<u4")
                short = len(ids) % capacity
                cuts = [0, *([short] if short else []), *range(short + capacity, len(ids) + 1, capacity)]
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    rows.append((doc, i, a, b - a, zlib.crc32(ids[a:b].tobytes()), task, int(seen[b - a])))
                    seen[b - a] += 1
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32", "_task", "_nth"])

    return cut


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 1024, end: int = 2) -> DataFrame:
    """Cut tokenized documents into pieces and place each in a sequence.

    A document's ids are those of its text (null: none) followed by ``end``.
    Only documents longer than ``capacity`` are cut, and only their first
    piece may be shorter than it. Special tokens written out in a text become
    those tokens. Returns one row per piece: doc_id, piece, start, length,
    ids_crc32, sequence_id and offset. Pieces fill each sequence from 0
    without gaps; rows that repeat are packed as often as they occur.

    The pieces are stored once. Only their number by length, at most
    ``capacity`` rows, comes to the driver, so the plan's size is bounded.
    """
    small_batches(docs.sparkSession)
    pieces = stored(docs.select("doc_id", "text").mapInArrow(_pieces(vocabulary or default_vocabulary(), capacity, end), "doc_id long, piece int, start long, length long, ids_crc32 long, _task int, _nth long"), "pieces")
    tasks = pieces.groupBy("length", "_task").agg(F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tasks = stored(tasks.withColumn("_before", before), "piece-counts")
    plan = plan_packing({r["length"]: r["n"] for r in tasks.groupBy("length").agg(F.sum("_n").alias("n")).collect()}, capacity)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        sequence, offset = plan.place(length.to_numpy(), rank.to_numpy())
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    placed = pieces.join(tasks.drop("_n"), ["length", "_task"]).withColumn("_at", place("length", F.col("_before") + F.col("_nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "_at.sequence_id", "_at.offset")


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens."""
    return pack_documents(load(spark, root, "documents"))
