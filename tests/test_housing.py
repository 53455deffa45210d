import numpy as np
import pytest
from pyspark.sql import functions as F

from sparklens.operators import neighbors
from sparklens.plans import housing as H
from sparklens.sources.tables import load
from tests.oracle import assert_matches


def test_knn_regress_matches_brute_force_sql(spark, root):
    assert_matches(H.housing_knn_regress(spark, root), H.HOUSING_KNN_REGRESS_SQL, root)


def test_knn_classify_matches_brute_force_sql(spark, root):
    assert_matches(H.housing_knn_classify(spark, root), H.HOUSING_KNN_CLASSIFY_SQL, root)


def test_knn_on_odd_rows(spark, odd_root):
    assert_matches(H.housing_knn_classify(spark, odd_root), H.HOUSING_KNN_CLASSIFY_SQL, odd_root)


def test_knn_ties_and_duplicates(spark):
    # made-up points: repeated coordinates and equal distances
    rows = [(i, float(i % 3), float(i % 2)) for i in range(40)] + [(100, 0.0, 0.0), (101, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "id bigint, x double, y double")
    got = neighbors.knn(df, "id", ["x", "y"], 5).toPandas()
    pts = np.array([(r[1], r[2]) for r in rows])
    ids = np.array([r[0] for r in rows])
    for q in range(len(rows)):
        d = ((pts - pts[q]) ** 2).sum(1)
        order = np.lexsort((ids, d))[:5]
        want = list(ids[order])
        have = list(got[got.qid == ids[q]].sort_values("rank").nid)
        assert have == want


def test_gradient_descent_matches_recursive_sql(spark, root):
    assert_matches(H.housing_gradient_descent(spark, root), H.HOUSING_GRADIENT_DESCENT_SQL, root, digits=7)


def test_gradient_descent_cost_never_rises(spark, root):
    c = H.housing_gradient_descent(spark, root).orderBy("step").toPandas().cost.to_numpy()
    assert (np.diff(c) <= 1e-12).all()


def test_linear_regression_matches_numpy(spark, root):
    pdf = load(spark, root, "housing").toPandas().dropna(subset=H.LINREG_FEATURES + ["median_house_value"])
    X = np.column_stack([np.ones(len(pdf))] + [pdf[c] for c in H.LINREG_FEATURES])
    beta = np.linalg.lstsq(X, pdf.median_house_value.to_numpy(), rcond=None)[0]
    got = dict(H.housing_linear_regression(spark, root).collect())
    for name, b in zip(["intercept"] + H.LINREG_FEATURES, beta):
        assert got[name] == pytest.approx(b, rel=1e-7)


def test_tree_laws(spark, root):
    reg = H.housing_tree_regressor(spark, root).toPandas()
    assert reg.prediction.nunique() <= 32
    sse = ((reg.median_house_value - reg.prediction) ** 2).sum()
    assert sse <= ((reg.median_house_value - reg.median_house_value.mean()) ** 2).sum()
    for _, g in reg.groupby("prediction"):
        assert g.median_house_value.mean() == pytest.approx(g.prediction.iloc[0], rel=1e-9)
    cls = H.housing_tree_classifier(spark, root).toPandas()
    assert set(cls.predicted) <= set(cls.ocean_proximity)
    assert (cls.predicted == cls.ocean_proximity).mean() >= cls.ocean_proximity.value_counts(normalize=True).max()


def test_kmeans_laws(spark, root):
    lab = H.housing_kmeans(spark, root).toPandas()
    pdf = load(spark, root, "housing").toPandas().dropna(subset=H.KMEANS_FEATURES).merge(lab, on="block_id")
    X = pdf[H.KMEANS_FEATURES].to_numpy()
    cents = pdf.groupby("cluster")[H.KMEANS_FEATURES].mean()
    assert len(cents) <= 5
    d = ((X[:, None, :] - cents.to_numpy()[None, :, :]) ** 2).sum(2)
    own = d[np.arange(len(X)), [list(cents.index).index(c) for c in pdf.cluster]]
    assert (own <= d.min(1) + 1e-6).all()


def test_reports(spark, root):
    rep = H.housing_knn_classification_report(spark, root).toPandas()
    assert {"macro avg", "weighted avg"} <= set(rep.label)
    m = H.housing_knn_regression_metrics(spark, root).first()
    assert m["rmse"] == pytest.approx(m["mse"] ** 0.5)


def test_knn_with_a_hot_location(spark):
    # made-up points: a third of them share one location
    rows = [(i, 1.0, 1.0) for i in range(30)] + [(100 + i, float(i % 9), float(i // 9)) for i in range(60)]
    df = spark.createDataFrame(rows, "id bigint, x double, y double")
    got = neighbors.knn(df, "id", ["x", "y"], 5).toPandas()
    pts = np.array([(r[1], r[2]) for r in rows])
    ids = np.array([r[0] for r in rows])
    for q in range(len(rows)):
        d = ((pts - pts[q]) ** 2).sum(1)
        want = list(ids[np.lexsort((ids, d))[:5]])
        assert list(got[got.qid == ids[q]].sort_values("rank").nid) == want


def test_knn_across_cells(spark):
    # made-up points: many on a line, so that cells differ in size, and cells of fewer points than neighbours
    rng = np.random.default_rng(5)
    pts = np.concatenate([rng.integers(0, 30, (300, 3)) / 4, np.column_stack([np.arange(100.0), np.ones(100), np.ones(100)])])
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pts.tolist())], "id bigint, x double, y double, z double")
    got = neighbors.knn(df, "id", ["x", "y", "z"], 7, target_per_cell=5).toPandas().sort_values(["qid", "rank"])
    want = [np.lexsort((np.arange(len(pts)), ((pts - p) ** 2).sum(1)))[:7] for p in pts]
    assert got.nid.tolist() == np.concatenate(want).tolist()


def test_a_point_asks_few_cells():
    rng = np.random.default_rng(6)
    pts = rng.normal(size=(64_000, 4))
    cells = neighbors.Cells.choose(pts, 6)
    at, cell = cells.within(pts, np.full(len(pts), 0.01))
    assert (np.bincount(cells.of(pts))[63:] == 1000).all()
    assert len(at) < 2 * len(pts) and set(zip(range(len(pts)), cells.of(pts).tolist())) <= set(zip(at.tolist(), cell.tolist()))


def test_knn_metrics_match_brute_force_sql(spark, root):
    assert_matches(H.housing_knn_classification_report(spark, root), H.HOUSING_KNN_CLASSIFICATION_REPORT_SQL, root)
    assert_matches(H.housing_knn_regression_metrics(spark, root), H.HOUSING_KNN_REGRESSION_METRICS_SQL, root)


def test_linear_regression_matches_sql(spark, root, odd_root):
    for r in (root, odd_root):
        assert_matches(H.housing_linear_regression(spark, r), H.HOUSING_LINEAR_REGRESSION_SQL, r)
