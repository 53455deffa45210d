"""Daily new cases per state: cleaning, exploration and model series.

Daily values: state names are trimmed and lower-cased, and a (state, date)
reported twice keeps the report latest in table order. The dense series
covers every day from a state's first to last date, forward-filled. The
model series is the dense series from 2022 on, smoothed by a trailing
seven-day mean whose first six days are back-filled.

The whole chain is hash-partitioned by state once; de-duplication, the
gap-filling window and every later window reuse that partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklens.functions import distributions as D
from sparklens.operators import profile, timeseries as ts
from sparklens.operators.relational import latest_per_key
from sparklens.session import stored
from sparklens.sources.tables import load, load_ordered, table_order

CUT = "2022-01-01"
KEY = ["state"]
LJUNG_BOX_LAGS = (7, 14, 21, 28, 35)


def daily_values(spark: SparkSession, root: str) -> DataFrame:
    """One row per (normalised state, date): the latest report in table order."""
    df = load_ordered(spark, root, "daily_cases").withColumn("state", F.lower(F.trim("state")))
    df = df.repartition("state")
    return latest_per_key(df, ["state", "date"], table_order(), ["cases_new"])


def dense_series(spark: SparkSession, root: str) -> DataFrame:
    return ts.densify_ffill(daily_values(spark, root), KEY, "date", "cases_new")


def cut_series(spark: SparkSession, root: str) -> DataFrame:
    """The dense series from 2022-01-01 on."""
    return dense_series(spark, root).where(F.col("date") >= F.lit(CUT).cast("date"))


def model_series(spark: SparkSession, root: str) -> DataFrame:
    """The 2022 series smoothed over seven days, first days back-filled."""
    return ts.smooth(cut_series(spark, root), KEY, "date", "cases_new")


def cases_fill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Dense daily series per state with forward-filled gaps."""
    return dense_series(spark, root).select("state", "date", "cases_new", "filled")


def cases_rolling_stats(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day mean and sample standard deviation."""
    r = ts.rolling_stats(dense_series(spark, root), KEY, "date", "cases_new", 7)
    return r.select("state", "date", "cases_new", "roll_mean", "roll_std")


def cases_smoothed(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day smoothed series with the first six days back-filled."""
    return ts.smooth(dense_series(spark, root), KEY, "date", "cases_new").select("state", "date", "smoothed")


def cases_lag_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each day's count beside the counts one and seven days earlier."""
    return ts.lags(dense_series(spark, root), KEY, "date", "cases_new", (1, 7)).select(
        "state", "date", "cases_new", "lag_1", "lag_7")


def state_weekly_cases(spark: SparkSession, root: str) -> DataFrame:
    """Weekly totals from 2022, weeks ending on Sunday, empty weeks as 0."""
    d = daily_values(spark, root).where(F.col("date") >= F.lit(CUT).cast("date"))
    return ts.weekly_totals(d, KEY, "date", "cases_new", "total_weekly_cases")


def top_states_weekly(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Weekly totals of the k states with the highest mean weekly total.

    The ranking is one row per state; only its k-row head is broadcast.
    """
    weekly = state_weekly_cases(spark, root)
    means = weekly.groupBy("state").agg(F.avg("total_weekly_cases").alias("mean_weekly"))
    top = (means.orderBy(F.col("mean_weekly").desc(), F.col("state").cast("binary")).limit(k)
           .withColumn("rank", F.row_number().over(
               Window.orderBy(F.col("mean_weekly").desc(), F.col("state").cast("binary"))).cast("int")))
    return weekly.join(F.broadcast(top), "state").select("state", "week_end", "total_weekly_cases", "mean_weekly", "rank")


def top_states_pivot(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """The top states' weekly totals as one column per state."""
    top = top_states_weekly(spark, root, k)
    names = [r["state"] for r in top.select("state", "rank").distinct().orderBy("rank").collect()]
    return top.groupBy("week_end").pivot("state", names).agg(F.first("total_weekly_cases")).orderBy("week_end")


def state_week_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Weekly totals as a matrix: a row per week, with a place for every state.

    ``states`` is the same sorted list on every row; a state without a total
    for the week has null at its place in ``cases``. Totals without a state
    take no part. Only the list of states, a single row, meets every week.
    """
    weekly = stored(state_weekly_cases(spark, root).where(F.col("state").isNotNull()), "weekly-cases")
    states = weekly.agg(F.array_sort(F.collect_set("state")).alias("states"))
    totals = F.map_from_entries(F.collect_list(F.struct("state", "total_weekly_cases")))
    weeks = weekly.groupBy("week_end").agg(totals.alias("totals")).crossJoin(F.broadcast(states))
    return weeks.select("week_end", "states", F.transform("states", lambda s: F.try_element_at("totals", s)).alias("cases"))


def cases_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily cases per weekday (0 = Monday) for every state."""
    d = daily_values(spark, root).where(F.col("cases_new").isNotNull())
    return d.groupBy("state", F.weekday("date").alias("weekday")).agg(
        F.count("cases_new").alias("n"), F.avg("cases_new").alias("mean_cases"))


def cases_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed series indexed by year and day of year."""
    s = ts.smooth(dense_series(spark, root), KEY, "date", "cases_new")
    return s.select("state", F.year("date").alias("year"), F.dayofyear("date").alias("day_of_year"), "smoothed")


def cases_decompose(spark: SparkSession, root: str) -> DataFrame:
    """Additive weekly decomposition of the 2022 series."""
    return ts.decompose(cut_series(spark, root), KEY, "date", "cases_new", 7)


def cases_acf(spark: SparkSession, root: str, nlags: int = 50) -> DataFrame:
    """Autocorrelation of the model series at lags 0..50 with Bartlett bands."""
    a = ts.acf(model_series(spark, root), KEY, "date", "smoothed", nlags)
    return ts.bartlett_band(a, KEY).select("state", "lag", "n", "acf", "band")


def cases_pacf(spark: SparkSession, root: str, nlags: int = 50) -> DataFrame:
    """Yule-Walker partial autocorrelation of the model series."""
    a = ts.acf(model_series(spark, root), KEY, "date", "smoothed", nlags)
    return ts.pacf(a, KEY, nlags)


def cases_ljung_box(spark: SparkSession, root: str) -> DataFrame:
    """Ljung-Box statistics of the unsmoothed 2022 series at lags 7..35."""
    hmax = max(LJUNG_BOX_LAGS)
    a = ts.acf(cut_series(spark, root), KEY, "date", "cases_new", hmax).where(F.col("acf").isNotNull())
    w = Window.partitionBy("state").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    term = F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf") / (F.col("n") - F.col("lag"))).otherwise(0.0)
    a = a.withColumn("_cum", F.sum(term).over(w))
    a = a.where(F.col("lag").isin(*LJUNG_BOX_LAGS) & (F.col("lag") < F.col("n")))
    stat = F.col("n") * (F.col("n") + 2) * F.col("_cum")
    a = a.withColumn("lb_stat", stat)
    return a.select("state", "lag", "n", "lb_stat", D.chi2_pvalue(F.col("lb_stat"), F.col("lag")).alias("lb_pvalue"))


def cases_qq_points(spark: SparkSession, root: str) -> DataFrame:
    """Normal QQ points of the 2022 daily counts per state."""
    return ts.qq_points(cut_series(spark, root), KEY, "cases_new")


def cases_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row, null, zero, negative and repeated-day counts per stored state name."""
    d = load(spark, root, "daily_cases")
    c = F.col("cases_new")
    return d.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(c.isNull(), 1)).alias("null_count"),
        F.count(F.when(c == 0, 1)).alias("zero_count"), F.count(F.when(c < 0, 1)).alias("negative_count"),
        F.count_distinct("date").alias("_days")).select(
        "state", "rows", "null_count", "zero_count", (100.0 * F.col("zero_count") / F.col("rows")).alias("zero_pct"),
        "negative_count", (F.col("rows") - F.col("_days")).alias("repeated_dates"))


def cases_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, std, quartiles, min and max of daily cases per state."""
    return profile.describe(daily_values(spark, root), KEY, "cases_new")


def cases_upper_outliers(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Days strictly above their state's upper interquartile fence."""
    d = daily_values(spark, root)
    q = profile.exact_quantiles(d, KEY, "cases_new", [0.25, 0.75], ["q25", "q75"])
    fence = q.select("state", (F.col("q75") + k * (F.col("q75") - F.col("q25"))).alias("upper_fence"))
    return (d.join(fence, "state").where(F.col("cases_new") > F.col("upper_fence"))
            .select("state", "date", "cases_new", "upper_fence"))


def cases_density(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on a grid with Scott's bandwidth, per state.

    Values are first collapsed to (state, value, count); each distinct value
    then adds its kernel at every grid point, summed with partial
    aggregation, so a state with many rows is spread over many tasks.
    """
    d = daily_values(spark, root).where(F.col("cases_new").isNotNull())
    st = d.groupBy("state").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("cases_new").alias("s"),
                                F.min("cases_new").cast("double").alias("lo"), F.max("cases_new").cast("double").alias("hi"))
    st = st.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn("h", F.col("s") * F.pow(F.col("n"), -0.2))
    vals = d.groupBy("state", "cases_new").agg(F.count(F.lit(1)).alias("c"))
    g = vals.join(st, "state").withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1)
    u = (x - F.col("cases_new")) / F.col("h")
    g = g.withColumn("x", x).withColumn("_k", F.col("c") * F.exp(-u * u / 2))
    out = g.groupBy("state", "point").agg(F.first("x").alias("x"), F.sum("_k").alias("_s"),
                                          F.first("n").alias("n"), F.first("h").alias("h"))
    return out.select("state", "point", "x",
                      (F.col("_s") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"))


def cases_approx_quartiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles from mergeable sketches (rank error ~ 1/accuracy)."""
    d = daily_values(spark, root).where(F.col("cases_new").isNotNull())
    q = d.groupBy("state").agg(F.count(F.lit(1)).alias("n"),
                               F.percentile_approx("cases_new", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select("state", "n", *[F.col("q")[i].cast("double").alias(nm) for i, nm in enumerate(["q25", "q50", "q75"])])


def cases_time_split(spark: SparkSession, root: str, train: float = 0.7) -> DataFrame:
    """First 70% of each state's model series is train, the rest test."""
    return ts.time_split(model_series(spark, root), KEY, "date", train).select("state", "date", "smoothed", "split")


# ---------------------------------------------------------------- SQL stating each result

DAILY_CTE = """
raw AS (SELECT row_number() OVER () AS _ord, lower(trim(state)) AS state, date, cases_new FROM daily_cases),
daily AS (SELECT state, date, cases_new FROM raw
          QUALIFY row_number() OVER (PARTITION BY state, date ORDER BY _ord DESC) = 1),
bounds AS (SELECT state, min(date) AS d0, max(date) AS d1 FROM daily GROUP BY state),
cal AS (SELECT state, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds),
joined AS (SELECT c.state, c.date, d.cases_new AS raw_v,
             last_value(d.cases_new IGNORE NULLS) OVER (PARTITION BY c.state ORDER BY c.date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff
           FROM cal c LEFT JOIN daily d ON c.state = d.state AND c.date = d.date),
dense AS (SELECT state, date, ff AS cases_new, raw_v IS NULL AS filled FROM joined WHERE ff IS NOT NULL)
"""


def _smoothed_cte(src: str, name: str) -> str:
    return f"""
{name}_r AS (SELECT state, date, cases_new,
    row_number() OVER (PARTITION BY state ORDER BY date) AS rn,
    avg(cases_new) OVER (PARTITION BY state ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rm
  FROM {src}),
{name}_b AS (SELECT *, max(CASE WHEN rn = 7 THEN rm END) OVER (PARTITION BY state) AS first_rm FROM {name}_r),
{name} AS (SELECT state, date, cases_new, CASE WHEN rn >= 7 THEN rm ELSE first_rm END AS smoothed
           FROM {name}_b WHERE first_rm IS NOT NULL)
"""


CUT_CTE = DAILY_CTE + f""",
cut AS (SELECT * FROM dense WHERE date >= DATE '{CUT}'),
{_smoothed_cte("cut", "model")}
"""

CASES_FILL_GAPS_SQL = f"WITH {DAILY_CTE} SELECT state, date, cases_new, filled FROM dense"

CASES_ROLLING_STATS_SQL = f"""
WITH {DAILY_CTE},
r AS (SELECT state, date, cases_new, row_number() OVER (PARTITION BY state ORDER BY date) AS rn,
        avg(cases_new) OVER w AS m, stddev_samp(cases_new) OVER w AS s
      FROM dense WINDOW w AS (PARTITION BY state ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT state, date, cases_new, CASE WHEN rn >= 7 THEN m END AS roll_mean, CASE WHEN rn >= 7 THEN s END AS roll_std
FROM r
"""

CASES_SMOOTHED_SQL = f"WITH {DAILY_CTE}, {_smoothed_cte('dense', 'sm')} SELECT state, date, smoothed FROM sm"

CASES_YEAR_OVER_YEAR_SQL = f"""
WITH {DAILY_CTE}, {_smoothed_cte('dense', 'sm')}
SELECT state, CAST(year(date) AS INTEGER) AS year, CAST(dayofyear(date) AS INTEGER) AS day_of_year, smoothed FROM sm
"""

CASES_LAG_PAIRS_SQL = f"""
WITH {DAILY_CTE}
SELECT state, date, cases_new,
       lag(cases_new, 1) OVER (PARTITION BY state ORDER BY date) AS lag_1,
       lag(cases_new, 7) OVER (PARTITION BY state ORDER BY date) AS lag_7
FROM dense
"""

_WEEKLY_CTE = DAILY_CTE + f""",
counted AS (SELECT * FROM daily WHERE date >= DATE '{CUT}'),
wk AS (SELECT state, CAST(date_trunc('week', date) + INTERVAL 6 DAY AS DATE) AS week_end, cases_new FROM counted),
wb AS (SELECT state, min(week_end) AS w0, max(week_end) AS w1 FROM wk GROUP BY state),
wcal AS (SELECT state, CAST(unnest(generate_series(w0, w1, INTERVAL 7 DAY)) AS DATE) AS week_end FROM wb),
weekly AS (SELECT c.state, c.week_end, CAST(coalesce(sum(w.cases_new), 0) AS BIGINT) AS total_weekly_cases
           FROM wcal c LEFT JOIN wk w ON c.state = w.state AND c.week_end = w.week_end
           GROUP BY c.state, c.week_end)
"""

STATE_WEEKLY_CASES_SQL = f"WITH {_WEEKLY_CTE} SELECT state, week_end, total_weekly_cases FROM weekly"

STATE_WEEK_MATRIX_SQL = f"""
WITH {_WEEKLY_CTE},
s AS (SELECT DISTINCT state FROM weekly WHERE state IS NOT NULL),
k AS (SELECT DISTINCT week_end FROM weekly WHERE state IS NOT NULL)
SELECT k.week_end, list(s.state ORDER BY s.state) AS states, list(w.total_weekly_cases ORDER BY s.state) AS cases
FROM k CROSS JOIN s LEFT JOIN weekly w ON w.state = s.state AND w.week_end = k.week_end GROUP BY k.week_end
"""

TOP_STATES_WEEKLY_SQL = f"""
WITH {_WEEKLY_CTE},
m AS (SELECT state, avg(total_weekly_cases) AS mean_weekly FROM weekly GROUP BY state),
t AS (SELECT state, mean_weekly, CAST(row_number() OVER (ORDER BY mean_weekly DESC, state) AS INTEGER) AS rank FROM m)
SELECT w.state, w.week_end, w.total_weekly_cases, t.mean_weekly, t.rank
FROM weekly w JOIN t ON w.state = t.state WHERE t.rank <= 4
"""

CASES_WEEKDAY_PROFILE_SQL = f"""
WITH {DAILY_CTE}
SELECT state, CAST(isodow(date) - 1 AS INTEGER) AS weekday, count(cases_new) AS n, avg(cases_new) AS mean_cases
FROM daily WHERE cases_new IS NOT NULL GROUP BY state, isodow(date)
"""

CASES_QUALITY_COUNTS_SQL = """
SELECT state, count(*) AS rows, count(*) FILTER (WHERE cases_new IS NULL) AS null_count,
       count(*) FILTER (WHERE cases_new = 0) AS zero_count,
       100.0 * count(*) FILTER (WHERE cases_new = 0) / count(*) AS zero_pct,
       count(*) FILTER (WHERE cases_new < 0) AS negative_count,
       count(*) - count(DISTINCT date) AS repeated_dates
FROM daily_cases GROUP BY state
"""

CASES_DESCRIBE_SQL = f"""
WITH {DAILY_CTE}
SELECT state, count(cases_new) AS n, avg(cases_new) AS mean,
       CASE WHEN count(cases_new) >= 2 THEN stddev_samp(cases_new) END AS std,
       CAST(min(cases_new) AS DOUBLE) AS min,
       quantile_cont(cases_new, 0.25) AS q25, quantile_cont(cases_new, 0.5) AS q50,
       quantile_cont(cases_new, 0.75) AS q75, CAST(max(cases_new) AS DOUBLE) AS max
FROM daily WHERE cases_new IS NOT NULL GROUP BY state
"""

CASES_UPPER_OUTLIERS_SQL = f"""
WITH {DAILY_CTE},
q AS (SELECT state, quantile_cont(cases_new, 0.75) + 1.5 * (quantile_cont(cases_new, 0.75)
        - quantile_cont(cases_new, 0.25)) AS upper_fence
      FROM daily WHERE cases_new IS NOT NULL GROUP BY state)
SELECT d.state, d.date, d.cases_new, q.upper_fence FROM daily d JOIN q ON d.state = q.state
WHERE d.cases_new > q.upper_fence
"""

CASES_DENSITY_SQL = f"""
WITH {DAILY_CTE},
v AS (SELECT state, CAST(cases_new AS DOUBLE) AS x FROM daily WHERE cases_new IS NOT NULL),
st AS (SELECT state, count(*) AS n, stddev_samp(x) AS s, min(x) AS lo, max(x) AS hi FROM v GROUP BY state
       HAVING count(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT state, n, s * pow(n, -0.2) AS h, lo, hi, CAST(unnest(range(0, 200)) AS INTEGER) AS point FROM st)
SELECT g.state, g.point, g.lo + g.point * (g.hi - g.lo) / 199 AS x,
       sum(exp(-pow((g.lo + g.point * (g.hi - g.lo) / 199 - v.x) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v ON g.state = v.state GROUP BY g.state, g.point, g.lo, g.hi, g.n, g.h
"""

CASES_TIME_SPLIT_SQL = f"""
WITH {CUT_CTE},
p AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY date) - 1 AS i, count(*) OVER (PARTITION BY state) AS n
      FROM model)
SELECT state, date, smoothed, CASE WHEN i < floor(0.7 * n) THEN 'train' ELSE 'test' END AS split FROM p
"""

CASES_QQ_POINTS_SQL = f"""
WITH {DAILY_CTE},
cut AS (SELECT * FROM dense WHERE date >= DATE '{CUT}'),
r AS (SELECT state, CAST(cases_new AS DOUBLE) AS value,
        row_number() OVER (PARTITION BY state ORDER BY cases_new) AS rank, count(*) OVER (PARTITION BY state) AS _n
      FROM cut)
SELECT state, rank, value, {D.norm_ppf_sql("(CAST(rank AS DOUBLE) / CAST(_n + 1 AS DOUBLE))")} AS theoretical FROM r
"""

CASES_ACF_SQL = f"""
WITH {CUT_CTE},
m AS (SELECT state, date, smoothed - avg(smoothed) OVER (PARTITION BY state) AS d,
        row_number() OVER (PARTITION BY state ORDER BY date) AS t, count(*) OVER (PARTITION BY state) AS n FROM model),
lags AS (SELECT CAST(unnest(range(0, 51)) AS INTEGER) AS lag),
num AS (SELECT a.state, l.lag, a.n, sum(a.d * b.d) AS s
        FROM m a CROSS JOIN lags l JOIN m b ON a.state = b.state AND b.t = a.t - l.lag
        WHERE l.lag <= a.n - 1 GROUP BY a.state, l.lag, a.n),
den AS (SELECT state, s AS s0 FROM num WHERE lag = 0),
r AS (SELECT num.state, lag, n, CASE WHEN s0 > 0 THEN s / s0 END AS acf FROM num JOIN den ON num.state = den.state)
SELECT state, lag, n, acf,
  CASE WHEN lag = 0 THEN 0.0 WHEN acf IS NULL THEN NULL
       ELSE 1.96 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf END) OVER (PARTITION BY state ORDER BY lag
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band
FROM r
"""

CASES_DECOMPOSE_SQL = f"""
WITH {DAILY_CTE},
cut AS (SELECT * FROM dense WHERE date >= DATE '{CUT}'),
p AS (SELECT state, date, CAST(cases_new AS DOUBLE) AS v,
        row_number() OVER (PARTITION BY state ORDER BY date) - 1 AS i, count(*) OVER (PARTITION BY state) AS n,
        avg(cases_new) OVER (PARTITION BY state ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS ma
      FROM cut),
p2 AS (SELECT *, CASE WHEN i >= 3 AND i <= n - 4 THEN ma END AS t FROM p WHERE n >= 14),
ends AS (SELECT state,
    regr_slope(t, i) FILTER (WHERE i BETWEEN 3 AND 9) AS sh, regr_intercept(t, i) FILTER (WHERE i BETWEEN 3 AND 9) AS ch,
    regr_slope(t, i) FILTER (WHERE i BETWEEN n - 10 AND n - 4) AS st,
    regr_intercept(t, i) FILTER (WHERE i BETWEEN n - 10 AND n - 4) AS ct
  FROM p2 GROUP BY state),
tr AS (SELECT p2.state, p2.date, p2.v, p2.i,
    CASE WHEN p2.t IS NOT NULL THEN p2.t WHEN p2.i < 3 THEN ends.ch + ends.sh * p2.i ELSE ends.ct + ends.st * p2.i END AS trend
  FROM p2 JOIN ends ON p2.state = ends.state),
ph AS (SELECT *, avg(v - trend) OVER (PARTITION BY state, i % 7) AS pm FROM tr),
ph2 AS (SELECT *, avg(CASE WHEN i < 7 THEN pm END) OVER (PARTITION BY state) AS pmm FROM ph)
SELECT state, date, v AS value, trend, pm - pmm AS seasonal, v - trend - (pm - pmm) AS residual FROM ph2
"""


# ---------------------------------------------------------------- forecasting

def cases_adf_test(spark: SparkSession, root: str) -> DataFrame:
    """Augmented Dickey-Fuller test of each state's smoothed 2022 series."""
    from sparklens.operators.forecast import adf_by_series

    return adf_by_series(model_series(spark, root), KEY, "date", "smoothed")


def _split_series(spark: SparkSession, root: str, train: float = 0.7) -> DataFrame:
    return ts.time_split(model_series(spark, root), KEY, "date", train)


def cases_auto_arima(spark: SparkSession, root: str) -> DataFrame:
    """Stepwise AIC choice of a non-seasonal ARIMA order on each state's training days."""
    from sparklens.operators.forecast import auto_arima_by_series

    train = _split_series(spark, root).where(F.col("split") == "train")
    return auto_arima_by_series(train, KEY, "date", "smoothed")


def cases_arima_forecast(spark: SparkSession, root: str, order: tuple[int, int, int] = (1, 1, 1)) -> DataFrame:
    """A given ARIMA order fitted per state on training days, test days forecast."""
    from sparklens.operators.forecast import arima_forecast_by_series

    return arima_forecast_by_series(_split_series(spark, root), KEY, "date", "smoothed", "split", order)


def case_forecast(spark: SparkSession, root: str, target: float = 0.15) -> DataFrame:
    """The forecasting recipe per state, judged by RMSE against 15% of the test mean.

    Fill, smooth, split 70/30 in time, choose the order by stepwise search,
    forecast the test span; one row per state with the order and the errors.
    """
    from sparklens.operators.forecast import arima_forecast_by_series

    fc = arima_forecast_by_series(_split_series(spark, root), KEY, "date", "smoothed", "split", None).cache()
    coefs = (fc.where(F.col("kind") == "coef").groupBy("state")
             .agg(*[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in ("p", "d", "q", "aic")]))
    err = F.col("actual") - F.col("value")
    errs = fc.where(F.col("kind") == "forecast").groupBy("state").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
        F.avg("actual").alias("mean_actual"))
    out = coefs.join(errs, "state")
    return out.select("state", F.col("p").cast("int"), F.col("d").cast("int"), F.col("q").cast("int"), "aic",
                      "n_test", "mse", F.sqrt("mse").alias("rmse"), "mae", "mean_actual",
                      (F.sqrt("mse") < target * F.col("mean_actual")).alias("passes"))
