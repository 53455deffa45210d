import numpy as np
import pytest

from sparklens.functions import arima as A
from sparklens.plans import cases as C


def test_adf_separates_stationary_and_random_walk():
    rng = np.random.default_rng(1)
    e = rng.normal(size=400)
    ar = np.zeros(400)
    for t in range(1, 400):
        ar[t] = 0.5 * ar[t - 1] + e[t]
    assert A.adf_test(ar)["p_value"] < 0.01
    assert A.adf_test(np.cumsum(e))["p_value"] > 0.05
    crit = A.adf_crit(10 ** 9)
    assert crit["5%"] == pytest.approx(-2.86154, abs=1e-4)


def test_arma_recovers_known_coefficients():
    rng = np.random.default_rng(7)
    n = 3000
    e = rng.normal(size=n)
    x = np.zeros(n)
    for t in range(2, n):
        x[t] = 0.6 * x[t - 1] - 0.2 * x[t - 2] + e[t] + 0.4 * e[t - 1]
    fit = A.fit_arima(x, (2, 0, 1))
    assert fit["phi"][0] == pytest.approx(0.6, abs=0.08)
    assert fit["phi"][1] == pytest.approx(-0.2, abs=0.08)
    assert fit["theta"][0] == pytest.approx(0.4, abs=0.08)


def test_auto_arima_random_walk_is_differenced():
    rng = np.random.default_rng(3)
    x = np.cumsum(rng.normal(size=500)) + 100
    fit = A.auto_arima(x)
    assert fit["order"][1] >= 1


def test_random_walk_forecast_is_flat_with_growing_band():
    x = np.cumsum(np.random.default_rng(5).normal(size=300))
    fit = A.fit_arima(x, (0, 1, 0))
    mean, lo, hi = A.forecast(x, fit, 10)
    assert np.allclose(mean, x[-1] + fit["c"] * np.arange(1, 11))
    assert np.all(np.diff(hi - lo) > 0)


def test_case_forecast_runs(spark, root):
    out = C.case_forecast(spark, root).toPandas()
    assert len(out) >= 1 and (out.rmse >= 0).all()
    adf = C.cases_adf_test(spark, root).toPandas()
    assert adf.p_value.between(0, 1).all()
    fc = C.cases_arima_forecast(spark, root).toPandas()
    f = fc[fc.kind == "forecast"]
    assert (f.lower <= f.value).all() and (f.value <= f.upper).all()


def test_exact_likelihood_equals_the_joint_density():
    # covariances of an ARMA(1, 1) process from its long moving-average form
    phi, theta, c, n = 0.7, 0.4, 0.5, 40
    psi = np.r_[1.0, (phi + theta) * phi ** np.arange(400)]
    cov = np.array([psi[k:] @ psi[:len(psi) - k] for k in range(n)])
    cov = cov[np.abs(np.subtract.outer(np.arange(n), np.arange(n)))]
    w = np.random.default_rng(2).normal(size=n)
    y = w - c / (1 - phi)
    s2 = y @ np.linalg.solve(cov, y) / n
    want = -0.5 * (n * np.log(2 * np.pi * s2) + np.linalg.slogdet(cov)[1] + n)
    assert A.exact_loglik(w, c, np.array([phi]), np.array([theta])) == pytest.approx(want, rel=1e-9)
    assert A.exact_loglik(w, c, np.array([1.0]), np.zeros(0)) is None


def test_order_does_not_depend_on_the_unit():
    rng = np.random.default_rng(11)
    for _ in range(3):
        noise = rng.normal(size=250)
        orders = {A.auto_arima(noise * unit)["order"] for unit in (0.01, 1.0, 1000.0)}
        assert len(orders) == 1 and sum(orders.pop()) <= 3
