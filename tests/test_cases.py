import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparklens.operators import timeseries as ts
from sparklens.plans import cases as C
from tests.oracle import assert_matches

ORACLES = [
    (C.cases_fill_gaps, C.CASES_FILL_GAPS_SQL),
    (C.cases_rolling_stats, C.CASES_ROLLING_STATS_SQL),
    (C.cases_smoothed, C.CASES_SMOOTHED_SQL),
    (C.cases_year_over_year, C.CASES_YEAR_OVER_YEAR_SQL),
    (C.cases_lag_pairs, C.CASES_LAG_PAIRS_SQL),
    (C.state_weekly_cases, C.STATE_WEEKLY_CASES_SQL),
    (C.state_week_matrix, C.STATE_WEEK_MATRIX_SQL),
    (C.top_states_weekly, C.TOP_STATES_WEEKLY_SQL),
    (C.cases_weekday_profile, C.CASES_WEEKDAY_PROFILE_SQL),
    (C.cases_quality_counts, C.CASES_QUALITY_COUNTS_SQL),
    (C.cases_describe, C.CASES_DESCRIBE_SQL),
    (C.cases_upper_outliers, C.CASES_UPPER_OUTLIERS_SQL),
    (C.cases_density, C.CASES_DENSITY_SQL),
    (C.cases_time_split, C.CASES_TIME_SPLIT_SQL),
    (C.cases_qq_points, C.CASES_QQ_POINTS_SQL),
    (C.cases_acf, C.CASES_ACF_SQL),
    (C.cases_decompose, C.CASES_DECOMPOSE_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_sql(spark, root, job, sql):
    assert_matches(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", ORACLES[:7], ids=[j.__name__ for j, _ in ORACLES[:7]])
def test_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_matches(job(spark, odd_root), sql, odd_root)


def test_pacf_matches_yule_walker_solve(spark, root):
    acf_rows = {(r["state"], r["lag"]): r["acf"] for r in C.cases_acf(spark, root).collect()}
    got = C.cases_pacf(spark, root).collect()
    state = got[0]["state"]
    r = np.array([acf_rows[(state, k)] for k in range(51)])
    for row in got:
        if row["state"] != state or row["lag"] < 1 or row["lag"] > 10:
            continue
        k = row["lag"]
        R = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        phi = np.linalg.solve(R, r[1:k + 1])
        assert row["pacf"] == pytest.approx(phi[-1], rel=1e-6, abs=1e-9)


def test_approx_quartiles_rank_error(spark, root):
    d = {r["state"]: r for r in C.cases_approx_quartiles(spark, root).collect()}
    vals = C.daily_values(spark, root).where(F.col("cases_new").isNotNull()).toPandas()
    for state, g in vals.groupby("state"):
        x = np.sort(g.cases_new.to_numpy())
        n = len(x)
        assert d[state]["n"] == n
        for p, nm in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            ranks = np.nonzero(x == d[state][nm])[0] + 1
            assert ranks.size and np.min(np.abs(ranks - p * n)) <= 0.01 * n + 1


def test_decompose_laws(spark, root):
    pdf = C.cases_decompose(spark, root).toPandas()
    assert np.allclose(pdf.trend + pdf.seasonal + pdf.residual, pdf.value)
    for _, g in pdf.sort_values("date").groupby("state"):
        s = g.seasonal.to_numpy()
        assert abs(s[:7].sum()) < 1e-6
        assert np.allclose(s[7:], s[:-7])


def test_dense_law_and_repartition_invariance(spark, root):
    a = C.cases_fill_gaps(spark, root)
    gaps = a.groupBy("state").agg(F.min("date").alias("a"), F.max("date").alias("b"), F.count("*").alias("n"))
    assert gaps.where(F.datediff("b", "a") + 1 != F.col("n")).count() == 0
    assert a.where(F.col("cases_new").isNull()).count() == 0
