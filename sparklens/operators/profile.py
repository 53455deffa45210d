"""Profiling: schema summaries, descriptive statistics, frequencies, quantiles.

Exact quantiles are computed without buffering a group's values in one
aggregation buffer: values are first pre-aggregated to (group, value, count)
with map-side combining, then a cumulative count over the distinct values of
each group locates the order statistics. A group's distinct values are sorted
by an external (spilling) sort, so a very large group slows one task but does
not exhaust its memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unpivot_values(df: DataFrame, by: Sequence[str], cols: Sequence[str],
                   name: str = "variable", value: str = "value",
                   cast: str = "double") -> DataFrame:
    """Long form (by..., name, value) of ``cols``; null values are kept."""
    return df.select(
        *by,
        F.explode(F.array(*[
            F.struct(F.lit(c).alias(name), F.col(f"`{c}`").cast(cast).alias(value))
            for c in cols
        ])).alias("_kv"),
    ).select(*by, f"_kv.{name}", f"_kv.{value}")


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str,
                    probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Linearly interpolated quantiles at position (n - 1) p, per group.

    Returns one row per group with ``n`` and one column per name. Null
    values are ignored. Ranks come from running counts over a range
    partitioned sort of the distinct (group, value) pairs, so even a group
    holding most of the rows is spread over many tasks.
    """
    from sparklens.operators.relational import global_running_sums

    by = list(by)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c")))
    cum = global_running_sums(counts, [*[F.col(b).asc_nulls_first() for b in by], F.col(value)], ["_c"])
    grp = cum.groupBy(*by).agg(F.min(F.col("cum__c") - F.col("_c")).alias("_off"), F.sum("_c").alias("_n"))
    if by:
        grp = grp.select(*[F.col(b).alias(f"_k{i}") for i, b in enumerate(by)], "_off", "_n")
        cond = [F.col(b).eqNullSafe(F.col(f"_k{i}")) for i, b in enumerate(by)]
        ranked = cum.join(grp, cond).drop(*[f"_k{i}" for i in range(len(by))])
    else:
        ranked = cum.join(F.broadcast(grp), F.lit(True))
    ranked = (ranked.withColumn("_hi", F.col("cum__c") - F.col("_off") - 1)
              .withColumn("_lo", F.col("_hi") - F.col("_c") + 1))
    aggs = [F.first("_n").alias("n")]
    for p, nm in zip(probs, names):
        pos = (F.col("_n") - 1) * F.lit(float(p))
        lo_i = F.floor(pos)
        hi_i = F.ceil(pos)
        aggs.append(F.max(F.when((F.col("_lo") <= lo_i) & (lo_i <= F.col("_hi")), F.col(value))).alias(f"_{nm}_lo"))
        aggs.append(F.max(F.when((F.col("_lo") <= hi_i) & (hi_i <= F.col("_hi")), F.col(value))).alias(f"_{nm}_hi"))
        aggs.append(F.first(pos - lo_i).alias(f"_{nm}_frac"))
    out = ranked.groupBy(*by).agg(*aggs)
    sel = [*by, "n"]
    for nm in names:
        lo, hi, fr = F.col(f"_{nm}_lo"), F.col(f"_{nm}_hi"), F.col(f"_{nm}_frac")
        sel.append((lo + (hi - lo) * fr).cast("double").alias(nm))
    return out.select(*sel)


def describe(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """n, mean, sample std, min, quartiles and max of ``value`` per group."""
    by = list(by)
    moments = (df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).cast("double").alias("min"),
        F.max(value).cast("double").alias("max"),
    ))
    q = exact_quantiles(df, by, value, [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    return (q.join(moments, by)
            .select(*by, "n", "mean",
                    F.when(F.col("n") >= 2, F.col("std")).alias("std"),
                    "min", "q25", "q50", "q75", "max"))


def box_stats(df: DataFrame, by: Sequence[str], value: str, k: float = 1.5) -> DataFrame:
    """Quartiles, Tukey whiskers at k IQR and the outlier count per group."""
    by = list(by)
    q = exact_quantiles(df, by, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    fenced = (df.where(F.col(value).isNotNull()).join(q, by)
              .withColumn("_iqr", F.col("q3") - F.col("q1"))
              .withColumn("_low", F.col("q1") - k * F.col("_iqr"))
              .withColumn("_high", F.col("q3") + k * F.col("_iqr")))
    v = F.col(value).cast("double")
    return fenced.groupBy(*by).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"),
        F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.first("_iqr").alias("iqr"),
        F.min(F.when(v >= F.col("_low"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_high"), v)).alias("whisker_high"),
        F.count(F.when((v < F.col("_low")) | (v > F.col("_high")), 1)).alias("n_outliers"),
    )


def frequency(df: DataFrame, cols: Sequence[str], missing: Column | None = None,
              cumulative: bool = True) -> DataFrame:
    """One-way frequency tables of several columns in one long table.

    ``missing`` decides which values are left out (default: null only).
    Cumulative figures accumulate in ascending byte order of the value.
    """
    long = unpivot_values(df, [], cols, cast="string")
    miss = F.col("value").isNull() if missing is None else missing
    counts = long.where(~miss).groupBy("variable", "value").agg(F.count(F.lit(1)).alias("count"))
    wv = Window.partitionBy("variable")
    out = counts.withColumn("percent", 100.0 * F.col("count") / F.sum("count").over(wv))
    if cumulative:
        wc = wv.orderBy(F.col("value").cast("binary")).rowsBetween(Window.unboundedPreceding, 0)
        out = (out.withColumn("cum_count", F.sum("count").over(wc))
               .withColumn("cum_percent", 100.0 * F.col("cum_count") / F.sum("count").over(wv)))
    return out


_PAIR_SUMS = ("n", "bad", "x", "y", "xx", "yy", "xy")


def _pair_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's counts, sums and products for every pair of its columns, as matrix products."""
    total = 0.0
    for batch in batches:
        here = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
        x = np.column_stack([c.fill_null(0.0).to_numpy() for c in batch.columns])
        bad = (~np.isfinite(x)).astype(float)
        x = np.where(bad > 0, 0.0, x)
        each, square = x.T @ here, (x * x).T @ here
        total = total + np.stack([here.T @ here, bad.T @ here + here.T @ bad, each, each.T, square, square.T, x.T @ x])
    if np.ndim(total):
        a, b = np.triu_indices(total.shape[1])
        yield pa.record_batch([pa.array(a), pa.array(b), *(pa.array(m[a, b]) for m in total)], ["a", "b", *_PAIR_SUMS])


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair with pairwise deletion.

    Every partition sends one row of sums for each pair, and these add up.
    Values are taken from their column's minimum on, which keeps the sums
    exact enough. A pair with fewer than two rows, a constant side or a value
    that is not finite has no correlation.
    """
    value = {c: F.col(f"`{c}`").cast("double") for c in cols}
    finite = lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), x)
    low = df.agg(*[F.min(finite(x)).alias(f"m{i}") for i, x in enumerate(value.values())]).first()
    moved = df.select(*[(x - F.lit(low[i] or 0.0)).alias(f"c{i}") for i, x in enumerate(value.values())])
    sums = moved.mapInArrow(_pair_sums, "a long, b long, " + ", ".join(f"{name} double" for name in _PAIR_SUMS))
    sums = sums.groupBy("a", "b").agg(*[F.sum(name).alias(name) for name in _PAIR_SUMS])
    n = F.col("n")
    spread = lambda one, square: F.when(n * F.col(square) - F.col(one) * F.col(one) > 1e-13 * n * F.col(square), n * F.col(square) - F.col(one) * F.col(one))
    r = F.try_divide(n * F.col("xy") - F.col("x") * F.col("y"), F.sqrt(spread("x", "xx")) * F.sqrt(spread("y", "yy")))
    r = F.when((n >= 2) & (F.col("bad") == 0) & r.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))
    names = F.array(*[F.lit(c) for c in cols])
    turns = F.array_distinct(F.array(F.struct(F.col("a").alias("i"), F.col("b").alias("j")), F.struct(F.col("b").alias("i"), F.col("a").alias("j"))))
    out = sums.select(F.explode(turns).alias("t"), n.cast("long").alias("n"), r.alias("r"))
    return out.select(F.get(names, F.col("t.i").cast("int")).alias("col_a"), F.get(names, F.col("t.j").cast("int")).alias("col_b"), "n", "r")


def schema_profile(df: DataFrame) -> DataFrame:
    """Position, name, Spark type and non-null count of every column."""
    fields = df.schema.fields
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)])
    structs = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                        F.lit(f.dataType.simpleString()).alias("type"),
                        F.col(f"_nn{i}").alias("non_null"), F.col("_rows").alias("rows"))
               for i, f in enumerate(fields)]
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def histogram(df: DataFrame, value: str, bins: int = 20) -> DataFrame:
    """Equal-width bins over [min, max]; the last bin holds the maximum.

    Empty bins are kept by joining the counts to the full list of bins. The
    range is two scalars, fetched with one aggregate before binning.
    """
    v = F.col(value).cast("double")
    lo, hi = df.agg(F.min(v), F.max(v)).first()
    if lo is None:
        return df.sparkSession.createDataFrame([], "bin int, lower double, upper double, count bigint")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    binned = (df.where(v.isNotNull())
              .select(F.least(F.floor((v - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int").alias("bin")))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    b = F.col("bin")
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + b * F.lit(width)).alias("lower"),
                    F.when(b == bins - 1, F.lit(hi)).otherwise(F.lit(lo) + (b + 1) * F.lit(width)).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))
