"""Quality scores from a linear support vector machine over scaled n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.llm.features import PAIR, WORD, Features, feature_sets, labelled_sample, linear_score
from sparklens.session import small_batches
from sparklens.sources.tables import load

FEATURES = Features((WORD, PAIR), repeats=True)
SIZE = 1 << FEATURES.bits

#: A document is good from this score on; the machine's decision boundary is mapped to it.
GOOD = 0.7


@dataclass
class QualityModel:
    """Weight and squared count ratio of each of the buckets, and the bias."""

    weights: np.ndarray
    squares: np.ndarray
    bias: float


def _support_vectors(cost: float, smoothing: float, epochs: int):
    """Class log-count ratios, then dual coordinate descent on the hinge loss."""

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        size = SIZE
        sets = [np.frombuffer(f, np.uint32) for f in rows["features"]]
        y = np.where(rows["label"].to_numpy() > 0, 1.0, -1.0)
        counts = {s: np.bincount(np.concatenate([np.zeros(0, np.uint32), *(x for x, c in zip(sets, y, strict=True) if c == s)]), minlength=size) + smoothing for s in (1.0, -1.0)}
        ratio = np.log(counts[1.0] / max(1, (y > 0).sum())) - np.log(counts[-1.0] / max(1, (y < 0).sum()))
        ratio[counts[1.0] + counts[-1.0] < 3 + 2 * smoothing] = 0  # in fewer than three documents
        sets = [x[ratio[x] != 0] for x in sets]
        lengths = [max(1e-9, float(np.sqrt((ratio[x] ** 2).sum()))) for x in sets]
        w, bias, dual = np.zeros(size), 0.0, np.zeros(len(sets))
        costs = np.where(y > 0, cost, cost * max(1.0, (y > 0).sum() / max(1, (y < 0).sum())))  # bad documents are fewer
        random = np.random.default_rng(7)
        for _ in range(epochs):
            for i in random.permutation(len(sets)):
                at, scale = sets[i], ratio[sets[i]] / lengths[i]
                gradient = y[i] * (w[at] @ scale + bias) - 1
                new = min(max(dual[i] - gradient / 2, 0.0), costs[i])  # the scaled row and the bias term have length 1 each
                step = (new - dual[i]) * y[i]
                if step:
                    dual[i] = new
                    w[at] += step * scale
                    bias += step
        w *= ratio
        at = np.flatnonzero(ratio)
        return pd.DataFrame({"bucket": np.append(at, size), "weight": np.append(w[at], bias), "square": np.append(ratio[at] ** 2, 0)})

    return train


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 12_000, cost: float = 1.0, smoothing: float = 1.0, epochs: int = 10) -> QualityModel:
    """Fit on about ``most`` labelled documents at most (labels: doc_id, quality).

    Features tell which words, punctuation runs and neighbouring pairs a text
    has. Each is scaled by the logarithm of its count ratio between good and
    bad documents. Without labelled rows every text scores 0.7.
    """
    rows = labelled_sample(docs, labels, "quality", most).select(feature_sets(FEATURES)(F.col("text")).alias("features"), "label")
    found = rows.withColumn("task", F.lit(0)).groupBy("task").applyInPandas(_support_vectors(cost, smoothing, epochs), "bucket long, weight double, square double").toPandas()
    table = np.zeros((2, SIZE + 1), np.float32)
    table[:, found["bucket"].to_numpy(np.int64)] = found[["weight", "square"]].to_numpy().T
    return QualityModel(table[0, :-1], table[1, :-1], float(table[0, -1]))


def score_quality(docs: DataFrame, model: QualityModel, column: str = "quality", sharpness: float = 3.0) -> DataFrame:
    """Add a score from 0 to 1 that is 0.7 on the decision boundary and rises with quality.

    Null and empty texts get the score of a text without known words.
    """
    bias = float(np.log(GOOD / (1 - GOOD))) + sharpness * model.bias
    small_batches(docs.sparkSession)
    return docs.withColumn(column, linear_score(sharpness * model.weights, bias, FEATURES, squares=model.squares)(F.col("text")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a quarter of the ids is held out from learning.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.7 on).
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs, labels = load(spark, root, "documents"), load(spark, root, "labels")
    model = fit_quality(docs, labels.where(~held_out))
    return score_quality(docs, model, "score").select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
