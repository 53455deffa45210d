"""Subscriber churn: four model families, default and grid-tuned, compared on
four stratified train shares by test accuracy and AUC.

Features are the median/mode-filled subscriber columns with text one-hot
encoded (first level dropped); z-scores are fitted on each split's training
rows. Tuning is 3-fold stratified cross-validation on the training rows; the
best candidate (ties to the first in grid order) is refitted on all of them.
Independent fits are submitted from a thread pool so Spark runs them
concurrently.
"""

from __future__ import annotations

import itertools
import math
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.operators import clean, metrics, sampling
from sparklens.plans.subscribers import ID, LABEL, SEED, TRAIN_SHARES, _kinds, impute_subscribers
from sparklens.sources.tables import load

# Candidate grids in grid order: parameter name -> values.
GRIDS = {
    "logistic": {"C": [0.1, 1.0, 10.0], "tol": [1e-4, 1e-3]},
    "tree": {"max_depth": [5, 10, 20], "min_samples_leaf": [5, 10, 20]},
    "forest": {"n_estimators": [100, 200], "max_depth": [10, 20], "min_samples_leaf": [2, 4]},
    "boosting": {"n_estimators": [100, 200], "learning_rate": [0.05, 0.1], "max_depth": [3, 5, 7],
                 "subsample": [0.8, 1.0]},
}
# Settings of the untuned ("Original") models.
DEFAULTS = {
    "logistic": {"C": 1.0, "tol": 1e-4},
    "tree": {"max_depth": 10, "min_samples_leaf": 1},
    "forest": {"n_estimators": 100, "max_depth": 5, "min_samples_leaf": 1},
    "boosting": {"n_estimators": 100, "learning_rate": 0.3, "max_depth": 6, "subsample": 1.0},
}


def candidates(model: str, grids: dict | None = None) -> list[dict]:
    grid = (grids or GRIDS)[model]
    names = list(grid)
    return [dict(zip(names, vals)) for vals in itertools.product(*[grid[n] for n in names])]


def params_text(params: dict) -> str:
    return ", ".join(f"{k}={v!r}" for k, v in params.items())


def estimator(model: str, params: dict, n_fit: int):
    if model == "logistic":
        return LogisticRegression(regParam=1.0 / (params["C"] * max(n_fit, 1)), elasticNetParam=0.0,
                                  standardization=False, tol=params["tol"], maxIter=100)
    if model == "tree":
        return RandomForestClassifier(numTrees=1, maxDepth=params["max_depth"], bootstrap=True,
                                      featureSubsetStrategy="sqrt", minInstancesPerNode=params["min_samples_leaf"],
                                      seed=SEED)
    if model == "forest":
        return RandomForestClassifier(numTrees=params["n_estimators"], maxDepth=params["max_depth"],
                                      minInstancesPerNode=params["min_samples_leaf"], featureSubsetStrategy="sqrt",
                                      seed=SEED)
    return GBTClassifier(maxIter=params["n_estimators"], stepSize=params["learning_rate"],
                         maxDepth=params["max_depth"], subsamplingRate=params["subsample"], lossType="logistic",
                         seed=SEED)


def prepared(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """Filled subscriber features with one-hot text columns, one row per subscriber."""
    imputed = impute_subscribers(load(spark, root, "subscribers"))
    numeric, text = _kinds(imputed)
    levels = clean.one_hot_levels(imputed, text)
    cols, exprs = [], []
    for c in numeric:
        cols.append(c)
        exprs.append(F.col(c).cast("double").alias(c))
    for c in text:
        for lv in levels[c][1:]:
            name = f"{c}_{lv}"
            cols.append(name)
            exprs.append(F.coalesce((F.col(c) == lv).cast("double"), F.lit(0.0)).alias(name))
    return imputed.select(ID, F.col(LABEL).cast("double").alias("label"), *exprs), cols


def _scaled(train: DataFrame, rows: DataFrame, cols: list[str]) -> DataFrame:
    st = train.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    z = []
    for c in cols:
        sd = st[f"s_{c}"] or 0.0
        z.append(((F.col(c) - F.lit(st[f"m_{c}"] or 0.0)) / F.lit(sd if sd > 0 else 1.0)).alias(c))
    out = rows.select(ID, "label", *[c for c in rows.columns if c in ("fold", "split")], *z)
    return VectorAssembler(inputCols=cols, outputCol="features").transform(out)


def _accuracy(model, df: DataFrame) -> float:
    return model.transform(df).select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def _evaluate(model, test: DataFrame) -> tuple[float, float]:
    scored = model.transform(test).withColumn("p1", vector_to_array("probability")[1]).cache()
    acc = scored.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    auc = metrics.auc_exact(scored, "label", "p1", 1.0)
    return acc, auc


def run_comparison(spark: SparkSession, root: str, shares=TRAIN_SHARES, parallelism: int = 4,
                   models: list[str] | None = None, grids: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Returns (grid search table, comparison table).

    ``grids`` replaces the candidate grids (same shape as ``GRIDS``).
    """
    data, cols = prepared(spark, root)
    data = data.cache()
    n = data.count()
    splits = sampling.stratified_splits(data.select(ID, F.col("label")), "label", ID, shares, SEED).cache()
    grid_rows, comp_rows = [], []
    models = models or list(grids or GRIDS)
    pool = ThreadPoolExecutor(max_workers=parallelism)
    for share in shares:
        member = splits.where(F.col("train_size") == float(share)).select(ID, "split")
        rows = data.join(member, ID)
        train_raw = rows.where(F.col("split") == "train")
        folds = sampling.stratified_folds(train_raw.select(ID, "label"), "label", ID, 3, SEED)
        train = _scaled(train_raw, train_raw.join(folds.select(ID, "fold"), ID), cols).cache()
        test = _scaled(train_raw, rows.where(F.col("split") == "test"), cols).cache()
        n_train = train.count()
        n_test = n - math.floor(Decimal(str(share)) * n)
        fold_sets = [(train.where(F.col("fold") != k).cache(), train.where(F.col("fold") == k).cache()) for k in range(3)]
        fold_sizes = [f[0].count() for f in fold_sets]

        def cv_score(model, params):
            accs = []
            for (fit_df, hold), m in zip(fold_sets, fold_sizes):
                accs.append(_accuracy(estimator(model, params, m).fit(fit_df), hold))
            return sum(accs) / len(accs)

        for model in models:
            cands = candidates(model, grids)
            scores = list(pool.map(lambda p: cv_score(model, p), cands))
            best_i = max(range(len(cands)), key=lambda i: (scores[i], -i))
            for i, (p, s) in enumerate(zip(cands, scores)):
                grid_rows.append((float(share), model, params_text(p), float(s), i == best_i))
            fitted = list(pool.map(lambda p: estimator(model, p, n_train).fit(train), [DEFAULTS[model], cands[best_i]]))
            for variant, fm in zip(["Original", "Tuned"], fitted):
                acc, auc = _evaluate(fm, test)
                comp_rows.append((float(share), model, variant, float(acc), auc, int(n_test)))
    pool.shutdown()
    grid = spark.createDataFrame(grid_rows, "train_size double, model string, params string, "
                                            "mean_accuracy double, is_best boolean")
    comp = spark.createDataFrame(comp_rows, "train_size double, model string, variant string, accuracy double, "
                                            "auc double, n_test bigint")
    return grid, comp


def subscriber_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Mean 3-fold cross-validated accuracy of every grid candidate per train share."""
    return run_comparison(spark, root)[0]


def subscriber_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Test accuracy and AUC of default and tuned models on four train shares."""
    return run_comparison(spark, root)[1]


def comparison_pivot(comp: DataFrame) -> DataFrame:
    """Accuracy and AUC pivoted to one column per (model, variant)."""
    keyed = comp.withColumn("mv", F.concat_ws("_", "model", "variant"))
    return keyed.groupBy("train_size").pivot("mv").agg(F.first("accuracy").alias("accuracy"), F.first("auc").alias("auc"))
