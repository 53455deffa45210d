"""Per-series unit-root tests, order search and ARIMA forecasts.

Each series is grouped by its keys and handed to a NumPy kernel with
``applyInPandas``; a series holds at most one row per calendar day, so a
group is small and bounded, while the number of series sets parallelism.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklens.functions import arima as A


def _keys_schema(df: DataFrame, by: Sequence[str]) -> str:
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return ", ".join(f"{k} {types[k]}" for k in by)


def adf_by_series(df: DataFrame, by: Sequence[str], ts: str, value: str) -> DataFrame:
    by = list(by)
    schema = (_keys_schema(df, by) + ", n bigint, adf_stat double, p_value double, used_lag int, nobs int, "
              "crit_1 double, crit_5 double, crit_10 double, suggested_d int")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        x = pdf[value].to_numpy(float)
        r = A.adf_test(x) if len(x) >= 12 and np.ptp(x) > 0 else {}
        row = {k: pdf[k].iloc[0] for k in by}
        row.update({"n": len(x)})
        for c in ["adf_stat", "p_value", "used_lag", "nobs", "crit_1", "crit_5", "crit_10", "suggested_d"]:
            row[c] = r.get(c)
        return pd.DataFrame([row])

    return df.groupBy(*by).applyInPandas(run, schema)


def auto_arima_by_series(df: DataFrame, by: Sequence[str], ts: str, value: str) -> DataFrame:
    by = list(by)
    schema = _keys_schema(df, by) + ", n bigint, p int, d int, q int, aic double, sigma2 double"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf.sort_values(ts)[value].to_numpy(float)
        fit = A.auto_arima(x) if len(x) >= 20 else None
        row = {k: pdf[k].iloc[0] for k in by}
        row["n"] = len(x)
        if fit is None:
            row.update({"p": None, "d": None, "q": None, "aic": None, "sigma2": None})
        else:
            p, d, q = fit["order"]
            row.update({"p": p, "d": d, "q": q, "aic": fit["aic"], "sigma2": fit["sigma2"]})
        return pd.DataFrame([row])

    return df.groupBy(*by).applyInPandas(run, schema)


def arima_forecast_by_series(df: DataFrame, by: Sequence[str], ts: str, value: str, split: str,
                             order: tuple[int, int, int] | None = None) -> DataFrame:
    """Fit on the 'train' rows, forecast the 'test' rows with 95% intervals.

    Returns a long table: kind 'coef' (name, value), 'fitted' (train days:
    value, residual) and 'forecast' (test days: value, lower, upper). With
    ``order=None`` the order is chosen by the stepwise search.
    """
    by = list(by)
    schema = (_keys_schema(df, by) + f", kind string, name string, {ts} date, actual double, value double, "
              "lower double, upper double, residual double")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        train = pdf[pdf[split] == "train"]
        test = pdf[pdf[split] == "test"]
        x = train[value].to_numpy(float)
        keys = {k: pdf[k].iloc[0] for k in by}
        fit = None
        if len(x) >= 20:
            fit = A.fit_arima(x, order) if order is not None else A.auto_arima(x)
        rows = []
        if fit is None:
            return pd.DataFrame(columns=by + ["kind", "name", ts, "actual", "value", "lower", "upper", "residual"])
        p, d, q = fit["order"]
        coefs = [("p", p), ("d", d), ("q", q), ("const", fit["c"]), ("sigma2", fit["sigma2"]), ("aic", fit["aic"])]
        coefs += [(f"ar{i + 1}", v) for i, v in enumerate(fit["phi"])] + [(f"ma{j + 1}", v) for j, v in enumerate(fit["theta"])]
        for name, v in coefs:
            rows.append({**keys, "kind": "coef", "name": name, ts: None, "actual": None, "value": float(v),
                         "lower": None, "upper": None, "residual": None})
        resid = fit["resid"]
        offset = len(x) - len(resid)
        for i, (day, actual) in enumerate(zip(train[ts], x)):
            r = resid[i - offset] if i >= offset else None
            rows.append({**keys, "kind": "fitted", "name": None, ts: day, "actual": actual,
                         "value": None if r is None else actual - r, "lower": None, "upper": None, "residual": r})
        if len(test):
            mean, lo, hi = A.forecast(x, fit, len(test))
            for day, actual, m, a, b in zip(test[ts], test[value].to_numpy(float), mean, lo, hi):
                rows.append({**keys, "kind": "forecast", "name": None, ts: day, "actual": actual, "value": float(m),
                             "lower": float(a), "upper": float(b), "residual": float(actual - m)})
        return pd.DataFrame(rows)

    return df.groupBy(*by).applyInPandas(run, schema)
