import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from sparklens.plans import subscribers as S
from sparklens.plans import telco as T
from sparklens.sources.tables import load
from tests.oracle import assert_matches

ORACLES = [
    (T.telco_churn_crosstab, T.TELCO_CHURN_CROSSTAB_SQL),
    (T.telco_churn_features, T.TELCO_CHURN_FEATURES_SQL),
    (T.telco_distinct_values, T.TELCO_DISTINCT_VALUES_SQL),
    (S.subscriber_impute, S.SUBSCRIBER_IMPUTE_SQL),
    (S.subscriber_one_hot, S.SUBSCRIBER_ONE_HOT_SQL),
    (S.subscriber_standardize, S.SUBSCRIBER_STANDARDIZE_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_sql(spark, root, job, sql):
    assert_matches(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", ORACLES[:4], ids=[j.__name__ for j, _ in ORACLES[:4]])
def test_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_matches(job(spark, odd_root), sql, odd_root)


def test_split_sizes(spark, root):
    s = T.telco_train_test_split(spark, root).toPandas()
    n = load(spark, root, "telco_customers").count()
    assert len(s) == n and (s.split == "test").sum() == math.ceil(0.3 * n)


def test_stratified_split_and_folds(spark, root):
    subs = load(spark, root, "subscribers").select("Customer_ID", "churn").toPandas()
    n = len(subs)
    sp = S.subscriber_stratified_split(spark, root).toPandas().merge(subs, on="Customer_ID")
    for p, g in sp.groupby("train_size"):
        tr = g[g.split == "train"]
        assert len(tr) == math.floor(round(p * 10) * n / 10)
        for c, gc in g.groupby("churn"):
            assert abs((gc.split == "train").sum() - p * len(gc)) <= 1
    f = S.subscriber_folds(spark, root).toPandas().merge(subs, on="Customer_ID")
    for c, gc in f.groupby("churn"):
        counts = gc.fold.value_counts()
        assert counts.max() - counts.min() <= 1 and set(counts.index) == {0, 1, 2}


def test_roc_auc_matches_pairs(spark, root):
    roc = S.subscriber_feature_roc(spark, root).toPandas()
    d = load(spark, root, "subscribers").select("eqpdays", "churn").dropna().toPandas()
    pos = d.eqpdays[d.churn == 1].to_numpy()
    neg = d.eqpdays[d.churn == 0].to_numpy()
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert roc.auc.iloc[0] == pytest.approx(auc, rel=1e-9)
    pts = roc.sort_values("fpr", na_position="first")
    assert len(roc) == d.eqpdays.nunique() + 1
    trap = np.trapezoid(roc.sort_values(["fpr", "tpr"]).tpr, roc.sort_values(["fpr", "tpr"]).fpr)
    assert trap == pytest.approx(auc, rel=1e-9)


def test_tree_rules_laws(spark, root):
    rules = T.telco_tree_rules(spark, root).toPandas()
    feats = T.churn_features(spark, root).toPandas()
    assert len(rules) <= 8 and rules.n.sum() == len(feats)
    for _, r in rules.iterrows():
        mask = np.ones(len(feats), bool)
        for cond in r.conditions:
            name, op, t = cond.split(" ")
            mask &= (feats[name] <= float(t)) if op == "<=" else (feats[name] > float(t))
        assert mask.sum() == r.n


def test_churn_models_report(spark, root):
    rep = T.telco_churn_models(spark, root).toPandas()
    n = T.churn_features(spark, root).count()
    assert set(rep.model) == {"tree", "logistic"}
    for _, g in rep.groupby("model"):
        assert g.support.sum() == math.ceil(0.3 * n)
        assert g.accuracy.nunique() == 1


def test_roc_matches_sql(spark, root, odd_root):
    for r in (root, odd_root):
        assert_matches(S.subscriber_feature_roc(spark, r), S.SUBSCRIBER_FEATURE_ROC_SQL, r)
