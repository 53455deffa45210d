import numpy as np
import pytest

from sparklens.operators import profile
from sparklens.plans import posts as P
from tests.oracle import assert_matches

ORACLES = [
    (P.post_describe_by_type, P.POST_DESCRIBE_BY_TYPE_SQL),
    (P.post_box_stats, P.POST_BOX_STATS_SQL),
    (P.post_corr_matrix, P.POST_CORR_MATRIX_SQL),
    (P.post_like_histogram, P.POST_LIKE_HISTOGRAM_SQL),
    (P.post_time_frequency, P.POST_TIME_FREQUENCY_SQL),
    (P.post_engagement_prepare, P.POST_ENGAGEMENT_PREPARE_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_sql(spark, root, job, sql):
    assert_matches(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_matches(job(spark, odd_root), sql, odd_root)


def test_histogram_counts_sum_to_rows(spark, root):
    h = P.post_like_histogram(spark, root).toPandas()
    assert len(h) == 20 and h["count"].sum() == P.load(spark, root, "posts").count()


def test_correlations_of_odd_columns(spark):
    made = [(1.0, 2.0, 5.0, None, 1.0), (2.0, 4.5, 5.0, 1.0, float("nan")), (3.0, None, 5.0, None, 3.0), (4.0, 7.0, 5.0, None, 1.0)]
    out = profile.corr_matrix(spark.createDataFrame(made, "a double, b double, c double, d double, e double"), list("abcde"))
    got = {(r.col_a, r.col_b): (r.n, r.r) for r in out.collect()}
    assert len(got) == 25 and got["a", "b"] == got["b", "a"] and got["a", "b"][0] == 3
    assert got["a", "b"][1] == pytest.approx(np.corrcoef([1, 2, 4], [2, 4.5, 7])[0, 1])
    assert got["a", "c"] == (4, None) and got["a", "d"] == (1, None) and got["a", "e"] == (4, None)
    assert profile.corr_matrix(spark.createDataFrame([], "a double"), ["a"]).count() == 0
