"""Hashed n-gram features of texts and bounded samples of labelled documents."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklens.llm.hashing import WITH_PUNCTUATION, Slice, mix, slices, spans, unique_by_row, words

#: Offsets of the words that make up a feature: one word, two neighbours, two with one word between.
WORD, PAIR, SKIP = (0,), (0, 1), (0, 2)


@dataclass(frozen=True)
class Features:
    """What a text is described by; every feature falls into one of 2**bits buckets.

    ``shapes`` are n-grams and skip-grams of words, ``stems`` the first so many
    bytes of every longer word. With ``repeats``, bucket 0 tells that a text has
    some word three times over, with at most one other between.
    """

    shapes: tuple[tuple[int, ...], ...]
    stems: tuple[int, ...] = ()
    repeats: bool = False
    kinds: tuple[int, ...] = tuple(WITH_PUNCTUATION.tolist())
    bits: int = 20


def buckets(part: Slice, features: Features) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every feature of a slice, as often as it occurs."""
    kinds, bits = np.array(features.kinds, np.uint8), features.bits
    found = words(part, lower=True, kinds=kinds)
    rows, out = [], []
    for shape in features.shapes:
        n = max(0, len(found.hash) - shape[-1])
        value = np.full(n, len(shape) + 8 * shape[-1], np.uint64)
        for at in shape:
            value = mix(value + found.hash[at : at + n])
        same = found.row[:n] == found.row[shape[-1] : shape[-1] + n]
        rows.append(found.row[:n][same])
        out.append((value[same] >> np.uint64(64 - bits)).astype(np.uint32))
    for size in features.stems:
        longer = found.end - found.start > size
        start = found.start[longer]
        rows.append(found.row[longer])
        out.append((mix(spans(found.sums, start, start + size) + np.uint64(size)) >> np.uint64(64 - bits)).astype(np.uint32))
    if features.repeats:
        n, h = max(0, len(found.hash) - 4), found.hash
        again = (h[:n] == h[2 : n + 2]) & (h[:n] == h[4:]) & (found.row[:n] == found.row[4:]) & (kinds[part.data[found.start[:n]]] == 1)
        rows.append(np.unique(found.row[:n][again]))
        out.append(np.zeros(len(rows[-1]), np.uint32))
    return np.concatenate(rows), np.concatenate(out)


def feature_sets(features: Features) -> Callable[[Column], Column]:
    """A column function: each text's distinct buckets as little-endian 32-bit numbers."""

    @F.arrow_udf("binary")
    def sets(text: pa.Array) -> pa.Array:
        out = []
        for part in slices(text):
            row, bucket = unique_by_row(*buckets(part, features))
            at = np.searchsorted(row, np.arange(part.rows + 1))
            out += [bucket[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
        return pa.array(out, pa.binary())

    return sets


def stored_sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The sets in a column that :func:`feature_sets` made, without copying them."""
    out = []
    for part in column.chunks:
        part = part.cast(pa.large_binary())
        _, at, data = part.buffers()
        at = np.frombuffer(at, np.int64)[part.offset : part.offset + len(part) + 1] // 4
        data = np.frombuffer(data, np.uint32, count=at[-1]) if data is not None else np.zeros(0, np.uint32)
        out += [data[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
    return out


def linear_score(weights: np.ndarray, bias: float, features: Features, squares: np.ndarray | None = None) -> Callable[[Column], Column]:
    """A column function: the logistic of ``bias`` plus the weights of a text's distinct buckets.

    With ``squares``, the sum of weights is divided by the root of the sum of
    the buckets' squares.
    """
    useful = weights != 0 if squares is None else squares != 0

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for part in slices(text):
            row, bucket = buckets(part, features)
            used = useful[bucket]
            row, bucket = unique_by_row(row[used], bucket[used])
            total = np.bincount(row, weights[bucket], minlength=part.rows)
            if squares is not None:
                total /= np.sqrt(np.maximum(np.bincount(row, squares[bucket], minlength=part.rows), 1e-18))
            out.append(1 / (1 + np.exp(-np.clip(bias + total, -500, 500))))
        return pa.array(np.concatenate(out), pa.float64())

    return score


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Text and label of about ``most`` labelled documents at most, chosen by a hash of doc_id.

    Only the sampled ids and labels, whose number is bounded, are broadcast to
    the documents. Rows without a label or id, and repeated labels of an id
    beyond one, are left out.
    """
    labels = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("_label"))
    share = min(1.0, most / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("_label").cast("int").alias("label"))
