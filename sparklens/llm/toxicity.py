"""Toxicity scores from a sparse logistic regression over hashed word features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.llm.features import PAIR, SKIP, WORD, Features, feature_sets, labelled_sample, linear_score, stored_sets
from sparklens.llm.hashing import ALPHANUMERIC
from sparklens.session import small_batches
from sparklens.sources.tables import load

FEATURES = Features((WORD, PAIR, SKIP), stems=(4, 6, 8), kinds=tuple(ALPHANUMERIC.tolist()))
SIZE = 1 << FEATURES.bits


@dataclass
class ToxicityModel:
    """Nonzero weights by bucket; ``weights`` has at most 2**20 of them."""

    index: np.ndarray
    weights: np.ndarray
    bias: float


def _ftrl(alpha: float, beta: float, l1: float, l2: float, epochs: int):
    """FTRL-proximal training over one group of (features, label) rows."""

    def train(rows: pa.Table) -> pa.Table:
        size = SIZE
        z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last coordinate is the bias
        order = np.random.default_rng(7).permutation(len(rows))
        examples, labels = stored_sets(rows.column("features")), rows.column("label").to_pylist()

        def weights(at: np.ndarray) -> np.ndarray:
            penalty = np.where(at == size, 0.0, l1)
            zi = z[at]
            w = -(zi - np.sign(zi) * penalty) / ((beta + np.sqrt(n[at])) / alpha + l2)
            return np.where(np.abs(zi) <= penalty, 0.0, w)

        for _ in range(epochs):
            for i in order:
                at = np.append(examples[i], np.uint32(size))
                w = weights(at)
                g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
                rate = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
                z[at] += g - rate * w
                n[at] += g * g
        w = weights(np.arange(size + 1))
        at = np.flatnonzero(w)
        return pa.table({"bucket": at, "weight": w[at]})

    return train


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 12_000, alpha: float = 1.0, beta: float = 1.0, l1: float = 10.0, l2: float = 0.0, epochs: int = 5) -> ToxicityModel:
    """Fit on about ``most`` labelled documents at most (labels: doc_id, toxic).

    Features are single words and their stems, neighbouring pairs and pairs
    with a word between, hashed to 2**20 buckets. Each bucket has its own learning rate,
    and the L1 penalty leaves most weights at zero. Without labelled rows the
    model has no weights and every text scores 0.5.
    """
    sample = labelled_sample(docs, labels, "toxic", most)
    rows = sample.select(feature_sets(FEATURES)(F.col("text")).alias("features"), "label")
    found = rows.withColumn("task", F.lit(0)).groupBy("task").applyInArrow(_ftrl(alpha, beta, l1, l2, epochs), "bucket long, weight double").toPandas()
    bias = found.loc[found["bucket"] == SIZE, "weight"].sum()
    found = found[found["bucket"] < SIZE]
    return ToxicityModel(found["bucket"].to_numpy(np.int64), found["weight"].to_numpy(np.float32), float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add the probability that ``text`` is toxic; null and empty texts get that of no words."""
    weights = np.zeros(SIZE, np.float32)
    weights[model.index] = model.weights
    small_batches(docs.sparkSession)
    return docs.withColumn(column, linear_score(weights, model.bias, FEATURES)(F.col("text")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a fifth of the ids is held out from learning.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    docs, labels = load(spark, root, "documents"), load(spark, root, "labels")
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model, "score").select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
