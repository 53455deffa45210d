import math

from sparklens.plans import churn_models as M
from sparklens.sources.tables import load

SMALL = {"logistic": {"C": [0.1, 1.0], "tol": [1e-4]}, "tree": {"max_depth": [3], "min_samples_leaf": [5, 10]},
         "forest": {"n_estimators": [5], "max_depth": [3], "min_samples_leaf": [2]},
         "boosting": {"n_estimators": [3], "learning_rate": [0.1], "max_depth": [2], "subsample": [1.0]}}


def test_grid_and_comparison_shapes(spark, small_root):
    grid, comp = M.run_comparison(spark, small_root, shares=[0.7], grids=SMALL)
    g = grid.toPandas()
    c = comp.toPandas()
    n = load(spark, small_root, "subscribers").count()
    assert g.groupby(["train_size", "model"]).is_best.sum().eq(1).all()
    assert g.mean_accuracy.between(0, 1).all()
    assert len(g) == 2 + 2 + 1 + 1
    assert set(c.variant) == {"Original", "Tuned"} and len(c) == 8
    assert (c.n_test == n - math.floor(0.7 * n)).all()
    assert c.auc.between(0, 1).all()


def test_params_text_in_grid_order():
    assert M.params_text({"C": 0.1, "tol": 0.0001}) == "C=0.1, tol=0.0001"
    assert len(M.candidates("boosting")) == 24 and len(M.candidates("logistic")) == 6
    assert len(M.candidates("tree")) == 9 and len(M.candidates("forest")) == 8
