import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from sparklens.plans import employment as E
from sparklens.sources.tables import load


def brute_fisher(table):
    rt = [sum(r) for r in table]
    ct = [sum(c) for c in zip(*table)]
    n = sum(rt)
    lf = lambda k: math.lgamma(k + 1)
    base = sum(map(lf, rt)) + sum(map(lf, ct)) - lf(n)
    lp = lambda t: base - sum(lf(x) for x in t)
    obs = lp(table[0] + table[1])
    total = 0.0
    for first in itertools.product(*[range(c + 1) for c in ct]):
        if sum(first) != rt[0]:
            continue
        second = [c - x for c, x in zip(ct, first)]
        p = lp(list(first) + second)
        if p <= obs + math.log1p(1e-7):
            total += math.exp(p)
    return math.exp(obs), total


def test_fisher_on_survey(spark, root):
    got = E.employment_wellbeing_fisher(spark, root).first()
    cells = E._status_cells(spark, root).collect()
    rows = sorted({r[0] for r in cells}); cols = sorted({r[1] for r in cells})
    grid = {(r[0], r[1]): r[2] for r in cells}
    table = [[grid.get((a, b), 0) for b in cols] for a in rows]
    prob, p = brute_fisher(table)
    assert got["p_value"] == pytest.approx(p, rel=1e-6)
    assert got["n"] == sum(map(sum, table))


def test_chi_square_matches_numpy(spark, root):
    cells = E._status_cells(spark, root).toPandas()
    tab = cells.pivot(index="Employment_Type", columns="well_being_status", values="count").fillna(0)
    tab = tab.sort_index().reindex(sorted(tab.columns), axis=1).to_numpy(float)
    n = tab.sum()
    e = np.outer(tab.sum(1), tab.sum(0)) / n
    chi = ((tab - e) ** 2 / e).sum()
    got = {r["statistic"]: r for r in E.employment_wellbeing_chi_square(spark, root).collect()}
    assert got["chi_square"]["value"] == pytest.approx(chi, rel=1e-9)
    lr = 2 * (tab[tab > 0] * np.log(tab[tab > 0] / e[tab > 0])).sum()
    assert got["likelihood_ratio"]["value"] == pytest.approx(lr, rel=1e-9)
    rs, cs = np.meshgrid(np.arange(1, tab.shape[0] + 1), np.arange(1, tab.shape[1] + 1), indexing="ij")
    w = tab.ravel()
    r = np.corrcoef(np.repeat(rs.ravel(), w.astype(int)), np.repeat(cs.ravel(), w.astype(int)))[0, 1]
    assert got["mantel_haenszel"]["value"] == pytest.approx((n - 1) * r * r, rel=1e-9)


def test_regression_and_tukey(spark, root):
    pdf = load(spark, root, "productivity").toPandas()
    d = pdf[(pdf.Hours_Worked_Per_Week > 0) & pdf.Productivity_Score.notna()]
    x = d.Hours_Worked_Per_Week.to_numpy(float)
    y = d.Productivity_Score.to_numpy(float) / x
    slope, intercept = np.polyfit(x, y, 1)
    got = E.productivity_hour_regression(spark, root).first()
    assert got["slope"] == pytest.approx(slope, rel=1e-9)
    assert got["intercept"] == pytest.approx(intercept, rel=1e-9)
    tk = E.hours_band_tukey(spark, root).collect()
    assert [(r["group_a"], r["group_b"]) for r in sorted(tk, key=lambda r: (r[0], r[1]))] == [
        ("Long", "Medium"), ("Long", "Short"), ("Medium", "Short")]
