"""Census blocks: nearest-neighbour prediction, regression, trees, k-means
and gradient descent on house values and ocean proximity."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.operators import metrics, models, neighbors
from sparklens.session import stored
from sparklens.sources.tables import load

ID = "block_id"
KNN_CLASS_FEATURES = ["longitude", "latitude", "housing_median_age", "median_income"]
KNN_REG_FEATURES = ["longitude", "latitude", "median_income"]
LINREG_FEATURES = ["longitude", "latitude", "median_income"]
TREE_REG_FEATURES = ["median_income", "housing_median_age", "total_rooms"]
TREE_CLASS_FEATURES = ["longitude", "latitude", "housing_median_age", "median_income"]
KMEANS_FEATURES = ["longitude", "latitude", "housing_median_age", "median_income"]
# Column names of the headerless housing file, in file order.
FILE_COLUMNS = ["longitude", "latitude", "housing_median_age", "total_rooms", "total_bedrooms", "population",
                "households", "median_income", "median_house_value", "ocean_proximity"]


def _complete(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.dropna(subset=cols)


def housing_knn_classify(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Ocean proximity by majority vote of the 5 nearest blocks."""
    df = _complete(load(spark, root, "housing"), KNN_CLASS_FEATURES + ["ocean_proximity"])
    neigh = neighbors.knn(df, ID, KNN_CLASS_FEATURES, k)
    pred = neighbors.knn_vote(neigh, df, ID, "ocean_proximity")
    return (df.select(ID, "ocean_proximity").join(pred.withColumnRenamed("qid", ID), ID)
            .select(ID, "ocean_proximity", "predicted"))


def housing_knn_regress(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """House value as the mean over the 5 nearest blocks."""
    df = _complete(load(spark, root, "housing"), KNN_REG_FEATURES + ["median_house_value"])
    neigh = neighbors.knn(df, ID, KNN_REG_FEATURES, k)
    pred = neighbors.knn_mean(neigh, df, ID, "median_house_value")
    return (df.select(ID, "median_house_value").join(pred.withColumnRenamed("qid", ID), ID)
            .select(ID, "median_house_value", "prediction"))


def housing_knn_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall and F1 of the nearest-neighbour classes."""
    return metrics.classification_report(stored(housing_knn_classify(spark, root), "predicted-classes"), "ocean_proximity", "predicted")


def housing_knn_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MSE, RMSE, MAE of the nearest-neighbour values against 15% of the mean."""
    return metrics.regression_metrics(stored(housing_knn_regress(spark, root), "predicted-values"), "median_house_value", "prediction")


def ols_coefficients(df: DataFrame, features: list[str], label: str) -> list[float] | None:
    """Least squares with intercept from centred cross-products (two passes)."""
    cols = features + [label]
    means = df.agg(*[F.avg(c).alias(c) for c in cols], F.count(F.lit(1)).alias("_n")).first()
    n = means["_n"]
    if n == 0:
        return None
    cen = {c: F.col(c) - F.lit(means[c]) for c in cols}
    prods = [F.sum(cen[a] * cen[b]).alias(f"{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    s = df.agg(*prods).first()
    p = len(features)
    m = np.zeros((p + 1, p + 1))
    for i in range(p + 1):
        for j in range(i, p + 1):
            m[i, j] = m[j, i] = s[f"{i}_{j}"]
    xtx, xty = m[:p, :p], m[:p, p]
    if n <= p or np.linalg.matrix_rank(xtx, tol=1e-10 * max(1.0, np.abs(xtx).max())) < p:
        return None
    beta = np.linalg.solve(xtx, xty)
    intercept = means[label] - sum(beta[i] * means[f] for i, f in enumerate(features))
    return [float(intercept)] + [float(b) for b in beta]


def housing_linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """OLS coefficients of house value on longitude, latitude and income."""
    df = _complete(load(spark, root, "housing"), LINREG_FEATURES + ["median_house_value"])
    coef = ols_coefficients(df, LINREG_FEATURES, "median_house_value")
    rows = [] if coef is None else list(zip(["intercept"] + LINREG_FEATURES, coef))
    return spark.createDataFrame(rows, "term string, coefficient double")


def housing_tree_regressor(spark: SparkSession, root: str, depth: int = 5) -> DataFrame:
    """Squared-error regression tree of depth 5 and its prediction for every block."""
    df = _complete(load(spark, root, "housing"), TREE_REG_FEATURES + ["median_house_value"])
    data = models.assemble(df, TREE_REG_FEATURES).cache()
    model = DecisionTreeRegressor(featuresCol="features", labelCol="median_house_value", maxDepth=depth,
                                  maxBins=64, seed=42).fit(data)
    return model.transform(data).select(ID, "median_house_value", "prediction")


def housing_tree_classifier(spark: SparkSession, root: str, depth: int = 4) -> DataFrame:
    """Gini tree of depth 4 predicting ocean proximity for every block."""
    df = _complete(load(spark, root, "housing"), TREE_CLASS_FEATURES + ["ocean_proximity"])
    indexer = StringIndexer(inputCol="ocean_proximity", outputCol="label", stringOrderType="alphabetAsc").fit(df)
    data = models.assemble(indexer.transform(df), TREE_CLASS_FEATURES).cache()
    model = models.gini_tree("features", "label", depth).fit(data)
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return back.transform(model.transform(data)).select(ID, "ocean_proximity", "predicted")


def housing_kmeans(spark: SparkSession, root: str, k: int = 5, seed: int = 42, restarts: int = 10) -> DataFrame:
    """Five clusters, best of ten seeded restarts, labelled A-E by mean longitude, latitude."""
    df = _complete(load(spark, root, "housing"), KMEANS_FEATURES)
    data = models.assemble(df, KMEANS_FEATURES).cache()
    model = models.best_kmeans(data, "features", k, seed, restarts)
    pred = model.transform(data)
    centres = pred.groupBy("prediction").agg(F.avg("longitude").alias("lo"), F.avg("latitude").alias("la")).collect()
    order = sorted(centres, key=lambda r: (r["lo"], r["la"]))
    names = {r["prediction"]: chr(ord("A") + i) for i, r in enumerate(order)}
    pairs = []
    for c, name in names.items():
        pairs += [F.lit(c), F.lit(name)]
    return pred.select(ID, F.element_at(F.create_map(*pairs), F.col("prediction")).alias("cluster"))


def gradient_descent_steps(s: dict, rate: float = 0.1, max_steps: int = 10_000,
                           cost_goal: float = 0.01, min_change: float = 1e-4) -> list[tuple]:
    """Batch gradient descent for y = m x + c from the sufficient statistics.

    ``s`` holds n, sx, sy, sxx, sxy, syy; every step's gradient and cost is
    exact arithmetic on those six numbers.
    """
    n, sx, sy, sxx, sxy, syy = (s[k] for k in ("n", "sx", "sy", "sxx", "sxy", "syy"))

    def cost(m, c):
        return (syy - 2 * m * sxy - 2 * c * sy + m * m * sxx + 2 * m * c * sx + n * c * c) / n

    m = c = 0.0
    j = cost(m, c)
    steps = [(0, m, c, j)]
    for step in range(1, max_steps + 1):
        dm = -2.0 / n * (sxy - m * sxx - c * sx)
        dc = -2.0 / n * (sy - m * sx - n * c)
        m, c = m - rate * dm, c - rate * dc
        new = cost(m, c)
        steps.append((step, m, c, new))
        if new <= cost_goal or abs(new - j) < min_change:
            break
        j = new
    return steps


def housing_gradient_descent(spark: SparkSession, root: str) -> DataFrame:
    """Every step of gradient descent on standardised income and house value."""
    df = load(spark, root, "housing").dropna(subset=["median_income", "median_house_value"])
    st = df.agg(F.avg("median_income").alias("mx"), F.stddev_pop("median_income").alias("sdx"),
                F.avg("median_house_value").alias("my"), F.stddev_pop("median_house_value").alias("sdy")).first()
    x = (F.col("median_income") - st["mx"]) / st["sdx"]
    y = (F.col("median_house_value") - st["my"]) / st["sdy"]
    s = df.select(x.alias("x"), y.alias("y")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("y") * F.col("y")).alias("syy")).first().asDict()
    return spark.createDataFrame(gradient_descent_steps(s), "step int, m double, c double, cost double")


def write_predictions_csv(df: DataFrame, path: str) -> None:
    """Write input rows with their appended prediction column as CSV."""
    from sparklens.sources.delimited import write_csv

    write_csv(df, path)


# ---------------------------------------------------------------- SQL stating each result

def _knn_cte(features: list[str], label: str) -> str:
    """Brute-force neighbours: every kept pair ranked by (distance, id)."""
    d = " + ".join(f"pow(a.{f} - b.{f}, 2)" for f in features)
    nn = " AND ".join(f"{c} IS NOT NULL" for c in features + [label])
    return f"""
pts AS (SELECT * FROM housing WHERE {nn}),
pairs AS (SELECT a.block_id AS qid, b.block_id AS nid, b.{label} AS lab,
            row_number() OVER (PARTITION BY a.block_id ORDER BY {d}, b.block_id) AS rk
          FROM pts a, pts b),
top AS (SELECT * FROM pairs WHERE rk <= 5)
"""


_REGRESS_CTE = _knn_cte(KNN_REG_FEATURES, "median_house_value") + """,
reg AS (SELECT p.block_id, p.median_house_value, t.prediction FROM pts p
        JOIN (SELECT qid, avg(lab) AS prediction FROM top GROUP BY qid) t ON p.block_id = t.qid)
"""

_CLASSIFY_CTE = _knn_cte(KNN_CLASS_FEATURES, "ocean_proximity") + """,
cls AS (SELECT p.block_id, p.ocean_proximity, b.lab AS predicted FROM pts p JOIN (
  SELECT qid, lab FROM (SELECT qid, lab, count(*) AS v FROM top GROUP BY qid, lab)
  QUALIFY row_number() OVER (PARTITION BY qid ORDER BY v DESC, lab) = 1) b ON p.block_id = b.qid)
"""

HOUSING_KNN_REGRESS_SQL = f"WITH {_REGRESS_CTE} SELECT * FROM reg"

HOUSING_KNN_CLASSIFY_SQL = f"WITH {_CLASSIFY_CTE} SELECT * FROM cls"

HOUSING_KNN_REGRESSION_METRICS_SQL = f"""
WITH {_REGRESS_CTE}
SELECT count(*) AS n, avg(pow(median_house_value - prediction, 2)) AS mse,
       sqrt(avg(pow(median_house_value - prediction, 2))) AS rmse, avg(abs(median_house_value - prediction)) AS mae,
       avg(median_house_value) AS mean_actual,
       sqrt(avg(pow(median_house_value - prediction, 2))) < 0.15 * avg(median_house_value) AS passes
FROM reg
"""

HOUSING_KNN_CLASSIFICATION_REPORT_SQL = f"""
WITH {_CLASSIFY_CTE},
labels AS (SELECT ocean_proximity AS label FROM cls UNION SELECT predicted FROM cls),
per AS (SELECT l.label,
          (SELECT count(*) FROM cls WHERE ocean_proximity = l.label) AS support,
          (SELECT count(*) FROM cls WHERE predicted = l.label) AS npred,
          (SELECT count(*) FROM cls WHERE ocean_proximity = l.label AND predicted = l.label) AS ok FROM labels l),
m AS (SELECT label, support, CASE WHEN npred > 0 THEN ok / npred ELSE 0.0 END AS precision,
        CASE WHEN support > 0 THEN ok / support ELSE 0.0 END AS recall FROM per),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
      FROM m),
acc AS (SELECT avg(CASE WHEN ocean_proximity = predicted THEN 1.0 ELSE 0.0 END) AS accuracy, count(*) AS n FROM cls)
SELECT label, precision, recall, f1, CAST(support AS BIGINT) AS support, accuracy FROM f, acc
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(max(acc.n) AS BIGINT), max(accuracy) FROM f, acc
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), CAST(max(acc.n) AS BIGINT), max(accuracy) FROM f, acc
"""

HOUSING_GRADIENT_DESCENT_SQL = """
WITH RECURSIVE d AS (SELECT median_income AS x0, median_house_value AS y0 FROM housing
                     WHERE median_income IS NOT NULL AND median_house_value IS NOT NULL),
st AS (SELECT avg(x0) AS mx, stddev_pop(x0) AS sdx, avg(y0) AS my, stddev_pop(y0) AS sdy FROM d),
z AS (SELECT (x0 - mx) / sdx AS x, (y0 - my) / sdy AS y FROM d, st),
s AS (SELECT CAST(count(*) AS DOUBLE) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy,
             sum(y * y) AS syy FROM z),
g(step, m, c, cost, prev) AS (
  SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE, syy / n, NULL::DOUBLE FROM s
  UNION ALL
  SELECT step + 1, nm, nc, (syy - 2 * nm * sxy - 2 * nc * sy + nm * nm * sxx + 2 * nm * nc * sx + n * nc * nc) / n, cost
  FROM (SELECT g.step, g.cost, g.prev, s.*,
          g.m - 0.1 * (-2.0 / s.n * (s.sxy - g.m * s.sxx - g.c * s.sx)) AS nm,
          g.c - 0.1 * (-2.0 / s.n * (s.sy - g.m * s.sx - s.n * g.c)) AS nc FROM g, s) t
  WHERE step < 10000 AND NOT (step > 0 AND (cost <= 0.01 OR abs(cost - prev) < 0.0001)))
SELECT CAST(step AS INTEGER) AS step, m, c, cost FROM g
"""

HOUSING_LINEAR_REGRESSION_SQL = """
WITH d AS (SELECT longitude AS x1, latitude AS x2, median_income AS x3, median_house_value AS y FROM housing
           WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND median_income IS NOT NULL
             AND median_house_value IS NOT NULL),
m AS (SELECT avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3, avg(y) AS my FROM d),
s AS (SELECT sum((x1 - m1) * (x1 - m1)) AS a11, sum((x1 - m1) * (x2 - m2)) AS a12, sum((x1 - m1) * (x3 - m3)) AS a13,
             sum((x2 - m2) * (x2 - m2)) AS a22, sum((x2 - m2) * (x3 - m3)) AS a23, sum((x3 - m3) * (x3 - m3)) AS a33,
             sum((x1 - m1) * (y - my)) AS b1, sum((x2 - m2) * (y - my)) AS b2, sum((x3 - m3) * (y - my)) AS b3 FROM d, m),
det AS (SELECT *, a11 * (a22 * a33 - a23 * a23) - a12 * (a12 * a33 - a23 * a13) + a13 * (a12 * a23 - a22 * a13) AS dd
        FROM s),
beta AS (SELECT (b1 * (a22 * a33 - a23 * a23) - a12 * (b2 * a33 - a23 * b3) + a13 * (b2 * a23 - a22 * b3)) / dd AS c1,
                (a11 * (b2 * a33 - a23 * b3) - b1 * (a12 * a33 - a23 * a13) + a13 * (a12 * b3 - b2 * a13)) / dd AS c2,
                (a11 * (a22 * b3 - b2 * a23) - a12 * (a12 * b3 - b2 * a13) + b1 * (a12 * a23 - a22 * a13)) / dd AS c3
         FROM det)
SELECT 'intercept' AS term, my - c1 * m1 - c2 * m2 - c3 * m3 AS coefficient FROM beta, m
UNION ALL SELECT 'longitude', c1 FROM beta
UNION ALL SELECT 'latitude', c2 FROM beta
UNION ALL SELECT 'median_income', c3 FROM beta
"""
