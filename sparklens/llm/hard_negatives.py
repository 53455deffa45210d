"""Hard negatives: rows of another label that are almost as close to an anchor as its positives.

The search keeps an inverted multi-index. Two codebooks, one for each half of
the vectors, divide the rows into cells. A cell's rows score at most the sum of
two half scores, each that of the codeword plus what its radius allows. An
anchor visits cells by falling sums and stops when no later one can change what
it has found. So the result is exact, however well the codebooks fit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklens.operators.relational import top_k_per_group
from sparklens.session import stored

#: Rows that the codebooks are fitted on, about; all rows are indexed.
SAMPLE = 20_000

#: Rows that are indexed together, those of a cell that are worth a visit, and anchors that search at once.
PIECE, CELL, ANCHORS = 1 << 16, 256, 8192

_FOUND = pa.schema([("anchor_id", pa.int64()), ("upper", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
_FOUND_SQL = "anchor_id long, upper long, vec_id long, score long"

_ALL = np.iinfo(np.int64)


def fit_codebook(rows: np.ndarray, codes: int, rounds: int = 10) -> np.ndarray:
    """Codewords by k-means, starting from evenly spaced rows."""
    book = rows[np.linspace(0, len(rows) - 1, min(codes, len(rows))).astype(int)].astype(float)
    for _ in range(rounds):
        code = nearest(rows, book)
        count = np.bincount(code, minlength=len(book))
        for i in np.flatnonzero(count):
            book[i] = rows[code == i].mean(0)
    return book


def nearest(rows: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Number of each row's closest codeword."""
    return np.argmin((book * book).sum(1) - 2 * rows @ book.T, axis=1)


class MultiIndex:
    """Rows by cell; the codebooks' halves are looked up apart."""

    def __init__(self, rows: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        self.books, self.half = books, books[0].shape[1]
        codes = []
        self.radii = []
        for half, book in zip((rows[:, : self.half], rows[:, self.half :]), books, strict=True):
            code = nearest(half, book)
            radius = np.full(len(book), -1.0)  # no rows
            np.maximum.at(radius, code, np.linalg.norm(half - book[code], axis=1))
            codes.append(code)
            self.radii.append(radius)
        cell = codes[0] * len(books[1]) + codes[1]
        self.order = np.argsort(cell, kind="stable")
        self.bounds = np.searchsorted(cell[self.order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()

    def visit(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Cells that have rows, as (highest possible score, first row, last row + 1), best first."""
        halves = []
        for part, book, radius in zip((query[: self.half], query[self.half :]), self.books, self.radii, strict=True):
            used = np.flatnonzero(radius >= 0)
            score = (book @ part + np.linalg.norm(part) * radius)[used]
            order = np.argsort(-score)
            halves.append((score[order].tolist(), used[order].tolist()))
        (first, i_code), (second, j_code) = halves
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            if j + 1 < len(second):
                heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if not j and i + 1 < len(first):
                heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            cell = i_code[i] * len(self.books[1]) + j_code[j]
            if self.bounds[cell] < self.bounds[cell + 1]:
                yield -bound, self.bounds[cell], self.bounds[cell + 1]


class Window:
    """The best rows with a score from ``lower`` to ``upper``; the smaller id wins a tie."""

    def __init__(self, lower: int, upper: int, most: int):
        self.lower, self.upper, self.most = lower, upper, most
        self.score, self.id = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """Rows below this score change nothing."""
        return int(self.score[-1]) if len(self.score) == self.most else self.lower

    def add(self, score: np.ndarray, ids: np.ndarray) -> None:
        fits = (score >= self.least) & (score <= self.upper)
        if fits.any():
            score, ids = np.append(self.score, score[fits]), np.append(self.id, ids[fits])
            order = np.lexsort((ids, -score))[: self.most]
            self.score, self.id = score[order], ids[order]


@dataclass
class Anchors:
    """Anchors that search together; each has one or more windows (lower, upper)."""

    id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    windows: list[list[tuple[int, int]]]


def _search(anchors: Anchors, books: tuple[np.ndarray, np.ndarray], same: bool, most: int):
    """Each window's best rows with the anchor's label or, unless ``same``, with another."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = [[Window(*w, most) for w in each] for each in anchors.windows]
        for ids, label, rows in _pieces(batches):
            index = MultiIndex(rows.astype(float), books)
            ids, label, rows = ids[index.order], label[index.order], rows[index.order]
            # sums below 2 ** 53 are exact as doubles
            exact = max(int(np.abs(rows).max()), int(np.abs(anchors.vector).max())) ** 2 * rows.shape[1] < 1 << 53
            rows, queries = (rows.astype(float), anchors.vector.astype(float)) if exact else (rows, anchors.vector)
            for anchor, own, query, wanted in zip(anchors.id.tolist(), anchors.label.tolist(), queries, windows, strict=True):
                for bound, start, end in index.visit(query):
                    least = min(w.least for w in wanted)
                    if bound * (1 + 1e-9) + 1 < least:
                        break
                    score = rows[start:end] @ query
                    fits = np.flatnonzero((score >= least) & ((label[start:end] == own) == same))
                    if len(fits):
                        fits = fits[ids[start:end][fits] != anchor]
                        for w in wanted:
                            w.add(score[fits].astype(np.int64), ids[start:end][fits])
        found = [(anchor, w.upper, i, s) for anchor, wanted in zip(anchors.id.tolist(), windows, strict=True) for w in wanted for i, s in zip(w.id.tolist(), w.score.tolist(), strict=True)]
        yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 4, schema=_FOUND)

    return search


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of a bounded number of rows at once."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= PIECE:
            yield _columns(pa.Table.from_batches(held))
            held = []
    if sum(map(len, held)):
        yield _columns(pa.Table.from_batches(held))


def _columns(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = rows.combine_chunks()
    vector = rows["vector"].combine_chunks()
    return rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vector.flatten().to_numpy().reshape(len(rows), -1)


def prepared_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows that take part: vec_id, label (long) and vector, whole numbers of 1 / ``scale``.

    Rows with a null anywhere, a component that isn't finite, or another length
    than most vectors take no part, nor do empty vectors. Repeated rows count once.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.when(finite, whole).alias("vector"))
    rows = stored(rows.where("size(vector) > 0").dropna().distinct(), "vectors")
    length = rows.select(F.mode(F.size("vector"), True).alias("n")).first()["n"]
    return rows.where(F.size("vector") == F.lit(length))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """The closest rows of other labels for each anchor and each of its positives.

    ``vectors`` has vec_id, embedding and label. Scores are inner products of
    the components times ``scale``, rounded down. An anchor's positives are the
    ``positives`` best others with its label. A positive's negatives are the
    ``negatives`` best rows with another label that score from ``percent`` of
    the positive's score up to all of it. The smaller vec_id wins a tie.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score; pairs without a negative have no row. See
    :func:`prepared_vectors` for rows that take no part.
    """
    rows = prepared_vectors(vectors, scale)
    if rows.isEmpty():
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    # of equal vectors with one label, only the smallest ids can be among the best
    most, by = max(positives + 1, negatives), ["label", "vector"]
    some = top_k_per_group(rows.withColumn("_deal", F.pmod(F.xxhash64("vec_id"), F.lit(16))), [*by, "_deal"], [F.col("vec_id")], most, "_rank")
    index = stored(top_k_per_group(some, by, [F.col("vec_id")], most, "_rank").select("vec_id", "label", "vector"), "vector-index")
    count = index.count()

    sample = index.where(F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(count)) < SAMPLE).toArrow()
    _, _, sample = _columns(sample)
    codes = int(np.clip(np.sqrt(min(count, PIECE) / CELL), 2, 64))
    half = sample.shape[1] // 2
    books = fit_codebook(sample[:, :half], codes), fit_codebook(sample[:, half:], codes)

    asked = stored(rows.where(anchors), "anchors")
    deals = -(-asked.count() // ANCHORS) or 1
    deal = F.pmod(F.xxhash64("vec_id"), F.lit(deals))

    def search(asking: DataFrame, same: bool, most: int) -> DataFrame:
        """``asking``: anchors with their windows. Each deal of them is sent to all rows."""
        parts = []
        for i in range(deals):
            table = asking.where(deal == i).toArrow()
            if len(table):
                ids, label, vector = _columns(table)
                windows = [[(w["lower"], w["upper"]) for w in each] for each in table["windows"].to_pylist()]
                parts.append(index.mapInArrow(_search(Anchors(ids, label, vector, windows), books, same, most), _FOUND_SQL))
        found = reduce(DataFrame.unionAll, parts) if parts else rows.sparkSession.createDataFrame([], _FOUND_SQL)
        return top_k_per_group(found, ["anchor_id", "upper"], [F.desc("score"), F.col("vec_id")], most)

    every = F.array(F.struct(F.lit(_ALL.min).alias("lower"), F.lit(_ALL.max).alias("upper")))
    best = stored(search(asked.withColumn("windows", every), True, positives).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    window = F.struct(F.expr(f"(positive_score * {percent} + 99) div 100").alias("lower"), F.col("positive_score").alias("upper"))
    wanted = best.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(window).alias("windows"))
    found = search(asked.join(wanted, "vec_id"), False, negatives)
    pairs = best.join(found.withColumnRenamed("upper", "positive_score"), ["anchor_id", "positive_score"])
    return pairs.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
