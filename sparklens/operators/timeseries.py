"""Time-series operators over long tables ``(keys..., ts, value)``.

Every window is partitioned by the series keys, so one series is one task's
sorted run and parallelism comes from the number of series. A series holds
at most one row per calendar step, so its size is bounded by the calendar,
not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparklens.functions.distributions import norm_ppf_sql


def _w(by: Sequence[str], ts: str):
    return Window.partitionBy(*by).orderBy(ts)


def densify_ffill(df: DataFrame, by: Sequence[str], ts: str, value: str) -> DataFrame:
    """Every day from a series' first to last date, forward-filled.

    One window pass: each row carries the latest non-null value so far and
    is exploded over the days up to the next stored date. Days before the
    first non-null value are dropped; ``filled`` marks carried values.
    """
    w = _w(by, ts)
    carried = F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    nxt = F.lead(ts).over(w)
    step = (df.select(*by, ts, value, carried.alias("_ff"), nxt.alias("_next"))
            .withColumn("_day", F.explode(F.sequence(F.col(ts), F.coalesce(F.date_sub("_next", 1), F.col(ts))))))
    return (step.where(F.col("_ff").isNotNull())
            .select(*by, F.col("_day").alias(ts), F.col("_ff").alias(value),
                    ((F.col("_day") != F.col(ts)) | F.col(value).isNull()).alias("filled")))


def rolling_stats(df: DataFrame, by: Sequence[str], ts: str, value: str, n: int = 7) -> DataFrame:
    """Trailing mean and sample std over n rows; null until n rows exist."""
    w = _w(by, ts)
    frame = w.rowsBetween(1 - n, 0)
    full = F.row_number().over(w) >= n
    return df.withColumns({
        "roll_mean": F.when(full, F.avg(value).over(frame)),
        "roll_std": F.when(full, F.stddev_samp(value).over(frame)),
    })


def smooth(df: DataFrame, by: Sequence[str], ts: str, value: str, n: int = 7,
           backfill: bool = True, name: str = "smoothed") -> DataFrame:
    """Trailing n-row mean, the first n-1 rows back-filled from the first mean.

    Series with fewer than n rows give no rows.
    """
    r = rolling_stats(df, by, ts, value, n)
    whole = Window.partitionBy(*by)
    out = r.withColumn("_first", F.first("roll_mean", ignorenulls=True).over(whole))
    sm = F.coalesce(F.col("roll_mean"), F.col("_first")) if backfill else F.col("roll_mean")
    return (out.where(F.col("_first").isNotNull()).withColumn(name, sm)
            .drop("roll_mean", "roll_std", "_first"))


def lags(df: DataFrame, by: Sequence[str], ts: str, value: str, steps: Sequence[int] = (1, 7)) -> DataFrame:
    w = _w(by, ts)
    return df.withColumns({f"lag_{k}": F.lag(value, k).over(w) for k in steps})


def week_ending_sunday(d: Column) -> Column:
    """The Sunday closing the Monday-to-Sunday week of date ``d``."""
    return F.date_add(F.trunc(d, "week"), 6)


def weekly_totals(df: DataFrame, by: Sequence[str], ts: str, value: str, name: str = "total") -> DataFrame:
    """Weekly sums labelled by Sunday, with every empty week in range as 0.

    Weeks without rows are generated by the same gap-exploding window pass
    as :func:`densify_ffill`, so no calendar table is joined.
    """
    wk = (df.withColumn("week_end", week_ending_sunday(F.col(ts)))
          .groupBy(*by, "week_end").agg(F.coalesce(F.sum(value), F.lit(0)).alias(name)))
    return fill_weeks(wk, by, name)


def fill_weeks(wk: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Insert every missing week between a series' first and last week as 0."""
    w = _w(by, "week_end")
    nxt = F.lead("week_end").over(w)
    ex = wk.select(*by, "week_end", name, nxt.alias("_next"))
    ex = ex.withColumn("_wk", F.explode(F.sequence(
        F.col("week_end"), F.coalesce(F.date_sub("_next", 7), F.col("week_end")), F.expr("INTERVAL 7 DAYS"))))
    return ex.select(*by, F.col("_wk").alias("week_end"),
                     F.when(F.col("_wk") == F.col("week_end"), F.col(name)).otherwise(F.lit(0)).cast("bigint").alias(name))


def positions(df: DataFrame, by: Sequence[str], ts: str) -> DataFrame:
    """0-based position ``i`` and series length ``n`` of every row."""
    w = _w(by, ts)
    return (df.withColumn("i", F.row_number().over(w) - 1)
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*by))))


def decompose(df: DataFrame, by: Sequence[str], ts: str, value: str, period: int = 7) -> DataFrame:
    """Additive decomposition with a centred moving-average trend.

    Trend ends are extrapolated by least-squares lines through the first and
    last ``period`` trend values; the seasonal part is the de-meaned average
    of ``value - trend`` per phase. ``period`` must be odd; series shorter
    than two periods give no rows.
    """
    if period % 2 == 0:
        raise ValueError("period must be odd")
    h = period // 2
    p = positions(df, by, ts).where(F.col("n") >= 2 * period)
    w = _w(by, ts)
    whole = Window.partitionBy(*by)
    i, n = F.col("i"), F.col("n")
    inner = (i >= h) & (i <= n - 1 - h)
    p = p.withColumn("_t", F.when(inner, F.avg(value).over(w.rowsBetween(-h, h))))
    head = (i >= h) & (i < h + period)
    tail = (i > n - 1 - h - period) & (i <= n - 1 - h)
    for tag, sel in (("h", head), ("t", tail)):
        p = (p.withColumn(f"_s{tag}", F.regr_slope(F.when(sel, F.col("_t")), F.when(sel, i.cast("double"))).over(whole))
             .withColumn(f"_c{tag}", F.regr_intercept(F.when(sel, F.col("_t")), F.when(sel, i.cast("double"))).over(whole)))
    trend = (F.when(inner, F.col("_t"))
             .when(i < h, F.col("_ch") + F.col("_sh") * i)
             .otherwise(F.col("_ct") + F.col("_st") * i))
    p = p.withColumn("trend", trend).withColumn("_phase", F.col("i") % period)
    p = p.withColumn("_pm", F.avg(F.col(value) - F.col("trend")).over(Window.partitionBy(*by, "_phase")))
    p = p.withColumn("_pmm", F.avg(F.when(i < period, F.col("_pm"))).over(whole))
    return p.select(*by, ts, F.col(value).cast("double").alias("value"), "trend",
                    (F.col("_pm") - F.col("_pmm")).alias("seasonal"),
                    (F.col(value) - F.col("trend") - (F.col("_pm") - F.col("_pmm"))).alias("residual"))


def acf(df: DataFrame, by: Sequence[str], ts: str, value: str, nlags: int = 50) -> DataFrame:
    """Sample autocorrelation with the whole-series mean and denominator.

    All lagged products come from one sorted window pass (one ``lag``
    column per lag) and one grouped aggregate; the result is long
    (by..., lag, n, acf). A constant series has null acf.
    """
    w = _w(by, ts)
    whole = Window.partitionBy(*by)
    d = df.withColumn("_d", F.when(F.min(value).over(whole) == F.max(value).over(whole), 0.0)
                      .otherwise(F.col(value) - F.avg(value).over(whole)))
    prods = [(F.col("_d") * F.lag("_d", k).over(w)).alias(f"_p{k}") for k in range(nlags + 1)]
    d = d.select(*by, *prods)
    sums = d.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), *[F.sum(f"_p{k}").alias(f"_s{k}") for k in range(nlags + 1)])
    rows = sums.select(*by, "n", "_s0", F.explode(F.array(*[
        F.struct(F.lit(k).alias("lag"), F.col(f"_s{k}").alias("_num")) for k in range(nlags + 1)])).alias("s"))
    rows = rows.select(*by, "s.lag", "n", "s._num", "_s0").where(F.col("lag") <= F.col("n") - 1)
    return rows.select(*by, "lag", "n", F.when(F.col("_s0") > 0, F.col("_num") / F.col("_s0")).alias("acf"))


def bartlett_band(acf_rows: DataFrame, by: Sequence[str], z: float = 1.96) -> DataFrame:
    """95% bands from the cumulative squared autocorrelations."""
    w = Window.partitionBy(*by).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    cum = F.coalesce(F.sum(F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf"))).over(w), F.lit(0.0))
    band = F.when(F.col("lag") == 0, F.lit(0.0)).otherwise(z * F.sqrt((1 + 2 * cum) / F.col("n")))
    return acf_rows.withColumn("band", F.when(F.col("acf").isNotNull() | (F.col("lag") == 0), band))


def durbin_levinson(r: np.ndarray, kmax: int) -> np.ndarray:
    """Partial autocorrelations phi_kk, k = 1..kmax, from autocorrelations r_0..r_kmax."""
    out = np.full(kmax, np.nan)
    if kmax < 1:
        return out
    phi = np.array([r[1]])
    out[0] = r[1]
    for k in range(2, kmax + 1):
        num = r[k] - np.dot(phi, r[k - 1:0:-1])
        den = 1.0 - np.dot(phi, r[1:k])
        pkk = num / den
        phi = np.append(phi - pkk * phi[::-1], pkk)
        out[k - 1] = pkk
    return out


def pacf(acf_rows: DataFrame, by: Sequence[str], nlags: int = 50, z: float = 1.96) -> DataFrame:
    """Yule-Walker partial autocorrelation per series (Durbin-Levinson).

    Works on the acf rows, one small group of at most nlags + 1 rows per
    series, with ``applyInPandas``.
    """
    by = list(by)
    key_types = {f.name: f.dataType.simpleString() for f in acf_rows.schema.fields if f.name in by}
    schema = ", ".join(f"{k} {key_types[k]}" for k in by) + ", lag int, n bigint, pacf double, band double"

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        n = int(pdf["n"].iloc[0])
        kmax = min(nlags, n // 2 - 1)
        r = pdf["acf"].to_numpy(dtype=float)
        lagv = np.arange(0, kmax + 1)
        if np.isnan(r[0]) or kmax < 0:
            vals = np.full(len(lagv), np.nan)
        else:
            vals = np.concatenate([[1.0], durbin_levinson(r, kmax)]) if kmax >= 1 else np.array([1.0])
        res = pd.DataFrame({"lag": lagv.astype("int32"), "n": n, "pacf": vals, "band": z / np.sqrt(n)})
        for k in by:
            res.insert(0, k, pdf[k].iloc[0])
        return res[by + ["lag", "n", "pacf", "band"]]

    return acf_rows.groupBy(*by).applyInPandas(per_series, schema)


def qq_points(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Sorted values against standard normal quantiles at i / (n + 1)."""
    w = Window.partitionBy(*by).orderBy(value)
    r = (df.withColumn("rank", F.row_number().over(w).cast("bigint"))
         .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*by))))
    p = "(CAST(rank AS DOUBLE) / CAST(_n + 1 AS DOUBLE))"
    return r.select(*by, "rank", F.col(value).cast("double").alias("value"),
                    F.expr(norm_ppf_sql(p)).alias("theoretical"))


def time_split(df: DataFrame, by: Sequence[str], ts: str, train: float = 0.7) -> DataFrame:
    """First floor(train * n) rows of each series are 'train', the rest 'test'."""
    p = positions(df, by, ts)
    cut = F.floor(F.col("n") * F.lit(str(train)).cast("decimal(12,9)"))
    return p.withColumn("split", F.when(F.col("i") < cut, "train").otherwise("test")).drop("i", "n")
