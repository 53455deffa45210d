"""Small per-series kernels for unit-root tests and ARIMA models (NumPy).

They run inside ``applyInPandas`` on one series at a time; Spark supplies
the parallelism across series. Methods follow the published literature:
the augmented Dickey-Fuller regression with MacKinnon's response-surface
p-values and critical values, the KPSS level-stationarity test, ARMA
estimation by Hannan-Rissanen regression refined by Gauss-Newton on the
conditional sum of squares, the exact likelihood from a Kalman filter, and
the Hyndman-Khandakar stepwise order search.
"""

from __future__ import annotations

import math

import numpy as np

from sparklens.functions.distributions import norm_cdf

# MacKinnon (1994) approximate asymptotic p-value surface, one regressor, constant term.
ADF_TAU_MAX, ADF_TAU_MIN, ADF_TAU_STAR = 2.74, -18.83, -1.61
ADF_SMALL_P = [2.1659, 1.4412, 0.038269]
ADF_LARGE_P = [1.7339, 0.93202, -0.12745, -0.010368]
# MacKinnon (2010) critical-value response surfaces, constant term: b0 + b1/T + b2/T^2 + b3/T^3.
ADF_CRIT = {"1%": [-3.43035, -6.5393, -16.786, -79.433],
            "5%": [-2.86154, -2.8903, -4.234, -40.040],
            "10%": [-2.56677, -1.5384, -2.809, 0.0]}
# KPSS level-stationarity critical value at 5% (Kwiatkowski et al., 1992).
KPSS_CRIT_5 = 0.463


def _ols(y: np.ndarray, X: np.ndarray):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    n, k = X.shape
    sigma2 = resid @ resid / max(n - k, 1)
    cov = sigma2 * np.linalg.pinv(X.T @ X)
    return beta, resid, cov


def mackinnon_p(tau: float) -> float:
    if tau > ADF_TAU_MAX:
        return 1.0
    if tau < ADF_TAU_MIN:
        return 0.0
    coefs = ADF_SMALL_P if tau <= ADF_TAU_STAR else ADF_LARGE_P
    return norm_cdf(sum(c * tau ** i for i, c in enumerate(coefs)))


def adf_crit(nobs: int) -> dict:
    return {k: b[0] + b[1] / nobs + b[2] / nobs ** 2 + b[3] / nobs ** 3 for k, b in ADF_CRIT.items()}


def adf_test(x: np.ndarray, maxlag: int | None = None) -> dict:
    """ADF with a constant; lag order by AIC on a common sample, then refit."""
    x = np.asarray(x, float)
    n = len(x)
    if maxlag is None:
        maxlag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    maxlag = max(0, min(maxlag, n // 2 - 2))
    dx = np.diff(x)

    def design(lag, start):
        rows = range(start, len(dx))
        y = dx[list(rows)]
        cols = [np.ones(len(y)), x[start:len(dx)]]
        for i in range(1, lag + 1):
            cols.append(dx[start - i:len(dx) - i])
        return y, np.column_stack(cols)

    best = None
    for lag in range(maxlag + 1):
        y, X = design(lag, maxlag)
        if len(y) <= X.shape[1] + 1:
            continue
        _, resid, _ = _ols(y, X)
        nobs = len(y)
        aic = nobs * math.log(resid @ resid / nobs) + 2 * X.shape[1]
        if best is None or aic < best[0]:
            best = (aic, lag)
    if best is None:
        return {}
    lag = best[1]
    y, X = design(lag, lag)
    beta, _, cov = _ols(y, X)
    tau = beta[1] / math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else float("nan")
    p = mackinnon_p(tau) if np.isfinite(tau) else float("nan")
    crit = adf_crit(len(y))
    return {"adf_stat": float(tau), "p_value": float(p), "used_lag": int(lag), "nobs": int(len(y)),
            "crit_1": crit["1%"], "crit_5": crit["5%"], "crit_10": crit["10%"],
            "suggested_d": 0 if p <= 0.05 else 1}


def kpss_stat(x: np.ndarray) -> float:
    """KPSS level statistic with a Newey-West long-run variance."""
    x = np.asarray(x, float)
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(math.trunc(4 * (n / 100.0) ** 0.25))
    lrv = e @ e / n
    for k in range(1, lags + 1):
        w = 1 - k / (lags + 1)
        lrv += 2 * w * (e[k:] @ e[:-k]) / n
    return float(s @ s / (n * n * lrv)) if lrv > 0 else 0.0


def choose_d(x: np.ndarray, max_d: int = 2) -> int:
    d = 0
    y = np.asarray(x, float)
    while d < max_d and len(y) > 10 and np.ptp(y) > 0 and kpss_stat(y) > KPSS_CRIT_5:
        y = np.diff(y)
        d += 1
    return d


def _residuals(w: np.ndarray, c: float, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Conditional residuals e_t = w_t - c - sum phi_i w_{t-i} - sum theta_j e_{t-j}.

    The autoregressive part is one vectorised product; only the moving-average
    recursion runs as a scalar loop (plain floats, which are faster than
    NumPy element access).
    """
    p, q = len(phi), len(theta)
    n = len(w)
    base = w[p:] - c
    for i in range(p):
        base = base - phi[i] * w[p - 1 - i:n - 1 - i]
    if q == 0:
        return base
    th = [float(t) for t in theta]
    b = base.tolist()
    e = [0.0] * len(b)
    for t in range(len(b)):
        v = b[t]
        for j in range(min(q, t)):
            v -= th[j] * e[t - j - 1]
        if not -1e150 < v < 1e150:
            return np.full(len(b), np.inf)
        e[t] = v
    return np.asarray(e)


def exact_loglik(w: np.ndarray, c: float, phi: np.ndarray, theta: np.ndarray) -> float | None:
    """Gaussian log-likelihood of all of ``w``, with the variance that fits best.

    A Kalman filter predicts each value from those before it, the first ones
    from the stationary distribution; so every order is judged on the same
    days. Returns None if the process is not stationary.
    """
    p, r = len(phi), max(len(phi), len(theta) + 1)
    move = np.eye(r, k=1)
    move[:p, 0] = phi
    if p and np.abs(np.linalg.eigvals(move)).max() > 0.999:
        return None
    gain = np.zeros(r)
    gain[0], gain[1:len(theta) + 1] = 1.0, theta
    noise = np.outer(gain, gain)
    spread, power = noise, move
    for _ in range(30):  # the sum of move^k noise move'^k, whose length doubles each time
        more = power @ spread @ power.T
        spread, power = spread + more, power @ power
        if np.abs(more).max() <= 1e-13 * np.abs(spread).max():
            break
    state, squares, logs, steady = np.zeros(r), 0.0, 0.0, False
    for value in (w - c / (1 - phi.sum())).tolist():
        if not steady:
            var = spread[0, 0]
            gain = move @ spread[:, 0] / var
            after = move @ spread @ move.T + noise - var * np.outer(gain, gain)
            steady, spread = np.abs(after - spread).max() < 1e-12, after
        error = value - state[0]
        squares += error * error / var
        logs += math.log(var)
        state = move @ state + gain * error
    n = len(w)
    return -0.5 * (n * math.log(2 * math.pi * squares / n) + logs + n) if squares > 0 else None


def fit_arma(w: np.ndarray, p: int, q: int, const: bool, iters: int = 15) -> dict | None:
    """ARMA(p, q) by Hannan-Rissanen, refined by Gauss-Newton on the CSS.

    The series is fitted in units of its standard deviation, so its own unit
    doesn't matter. ``stationary`` tells whether ``aic`` comes from the exact
    likelihood; otherwise it comes from the conditional one.
    """
    n = len(w)
    unit = float(np.std(w)) or 1.0
    w = w / unit
    k = p + q + int(const)
    if n < max(p, q) + k + 10:
        return None
    m = min(max(p + q + 2, int(math.log(n) ** 2)), n // 3)
    if q > 0:
        X = np.column_stack([np.ones(n - m)] + [w[m - i:n - i] for i in range(1, m + 1)])
        _, ehat, _ = _ols(w[m:], X)
        ehat = np.concatenate([np.zeros(m), ehat])
    else:
        ehat = np.zeros(n)
    s = max(p, q) + (m if q else 0)
    cols = ([np.ones(n - s)] if const else []) + [w[s - i:n - i] for i in range(1, p + 1)] + \
        [ehat[s - j:n - j] for j in range(1, q + 1)]
    if cols:
        beta, _, _ = _ols(w[s:], np.column_stack(cols))
    else:
        beta = np.zeros(0)
    params = np.asarray(beta, float)

    def unpack(par):
        c = par[0] if const else 0.0
        off = int(const)
        return c, par[off:off + p], par[off + p:off + p + q]

    def css(par):
        e = _residuals(w, *unpack(par))
        return e

    e = css(params)
    if not np.all(np.isfinite(e)):
        return None
    best = e @ e
    for _ in range(iters):
        if len(params) == 0:
            break
        J = np.empty((len(e), len(params)))
        for i in range(len(params)):
            h = 1e-6 * max(1.0, abs(params[i]))
            dp = params.copy()
            dp[i] += h
            J[:, i] = (css(dp) - e) / h
        if not np.all(np.isfinite(J)):
            break
        step, *_ = np.linalg.lstsq(J, -e, rcond=None)
        improved = False
        for scale in (1.0, 0.5, 0.25, 0.1):
            cand = params + scale * step
            ec = css(cand)
            if np.all(np.isfinite(ec)) and np.all(np.abs(ec) < 1e150) and ec @ ec < best:
                params, e, best, improved = cand, ec, ec @ ec, True
                break
        if not improved or abs(step).max() < 1e-8:
            break
    c, phi, theta = unpack(params)
    neff = len(e)
    sigma2 = best / neff
    if not np.isfinite(sigma2) or sigma2 <= 0:
        return None
    exact = exact_loglik(w, c, phi, theta)
    loglik = -0.5 * neff * (math.log(2 * math.pi * sigma2) + 1) if exact is None else exact
    aic = -2 * (loglik - (neff if exact is None else n) * math.log(unit)) + 2 * (k + 1)
    return {"c": float(c * unit), "phi": phi.tolist(), "theta": theta.tolist(), "sigma2": float(sigma2 * unit ** 2),
            "aic": float(aic), "resid": e * unit, "neff": neff, "stationary": exact is not None}


def fit_arima(x: np.ndarray, order: tuple[int, int, int]) -> dict | None:
    p, d, q = order
    w = np.diff(np.asarray(x, float), n=d) if d else np.asarray(x, float)
    fit = fit_arma(w, p, q, const=d < 2)
    if fit is None:
        return None
    fit.update({"order": order})
    return fit


def auto_arima(x: np.ndarray, max_p: int = 5, max_d: int = 2, max_q: int = 5) -> dict | None:
    """Hyndman-Khandakar stepwise search over (p, q) by AIC; d from KPSS.

    Fits that are not stationary don't compete, as they have no exact AIC.
    """
    d = choose_d(x, max_d)
    seen = {}

    def score(p, q):
        if (p, q) in seen:
            return seen[(p, q)]
        f = fit_arima(x, (p, d, q)) if 0 <= p <= max_p and 0 <= q <= max_q else None
        seen[(p, q)] = f if f is not None and f["stationary"] else None
        return seen[(p, q)]

    best = None
    for p, q in ((2, 2), (0, 0), (1, 0), (0, 1)):
        f = score(p, q)
        if f is not None and (best is None or f["aic"] < best["aic"]):
            best = f
    if best is None:
        return None
    while True:
        p0, _, q0 = best["order"]
        moved = False
        for dp, dq in ((-1, 0), (1, 0), (0, -1), (0, 1), (-1, -1), (1, 1), (-1, 1), (1, -1)):
            f = score(p0 + dp, q0 + dq)
            if f is not None and f["aic"] < best["aic"] - 1e-9:
                best, moved = f, True
                break
        if not moved:
            return best


def forecast(x: np.ndarray, fit: dict, steps: int, z: float = 1.96):
    """Mean forecasts and normal intervals from psi weights of the full ARIMA."""
    p, d, q = fit["order"]
    phi, theta, c = np.array(fit["phi"]), np.array(fit["theta"]), fit["c"]
    x = np.asarray(x, float)
    w = list(np.diff(x, n=d) if d else x)
    e = list(np.concatenate([np.zeros(len(w) - len(fit["resid"])), fit["resid"]]))
    out_w = []
    for h in range(steps):
        t = len(w)
        ar = sum(phi[i] * w[t - 1 - i] for i in range(p)) if p else 0.0
        ma = sum(theta[j] * e[t - 1 - j] for j in range(q)) if q else 0.0
        v = c + ar + ma
        w.append(v)
        e.append(0.0)
        out_w.append(v)
    # integrate the differenced forecasts back to levels
    levels = np.array(out_w)
    hist = x.copy()
    for k in range(d, 0, -1):
        base = np.diff(hist, n=k - 1)[-1] if k - 1 else hist[-1]
        levels = base + np.cumsum(levels)
    if d == 0:
        levels = np.array(out_w)
    # psi weights of (1 - phi(B)) (1 - B)^d y = (1 + theta(B)) e
    ar_poly = np.r_[1.0, -phi] if p else np.array([1.0])
    for _ in range(d):
        ar_poly = np.convolve(ar_poly, [1.0, -1.0])
    ma_poly = np.r_[1.0, theta] if q else np.array([1.0])
    psi = np.zeros(steps)
    for j in range(steps):
        val = ma_poly[j] if j < len(ma_poly) else 0.0
        for i in range(1, min(j, len(ar_poly) - 1) + 1):
            val -= ar_poly[i] * psi[j - i]
        psi[j] = val
    se = np.sqrt(fit["sigma2"] * np.cumsum(psi ** 2))
    return levels, levels - z * se, levels + z * se
