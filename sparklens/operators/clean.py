"""Cleaning: widths, missing-value counts, sentinels, recoding, imputation,
one-hot encoding, standardisation and range binning.

NULL is the only missing value these operators produce; blank strings and
sentinel texts are handled explicitly where a job asks for it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def q(name: str) -> Column:
    """Column reference that tolerates spaces and dots in names."""
    return F.col(f"`{name}`")


def cut_widths(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Cut text columns to declared widths (fixed-width character fields)."""
    return df.withColumns({c: F.substring(q(c), 1, w) for c, w in widths.items() if c in df.columns})


def is_blank(c: Column) -> Column:
    """Null, empty or only spaces."""
    return c.isNull() | (F.trim(c) == "")


def row_missing_count(df: DataFrame, numeric: Sequence[str], text: Sequence[str],
                      name: str = "missing_count") -> DataFrame:
    """Count null numerics plus null-or-blank texts in every row."""
    flags = [q(c).isNull().cast("int") for c in numeric] + [is_blank(q(c)).cast("int") for c in text]
    total = F.lit(0)
    for f in flags:
        total = total + f
    return df.withColumn(name, total.cast("int"))


def replace_text(df: DataFrame, old: str, new: str | None, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace an exact text value in the given (default: all string) columns."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    repl = F.lit(new).cast("string")
    return df.withColumns({c: F.when(q(c) == old, repl).otherwise(q(c)) for c in cols})


def recode(col: Column, mapping: Mapping, default: Column | None = None) -> Column:
    """Map values through a literal dictionary; unmapped values become null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked = F.try_element_at(F.create_map(*pairs), col)
    return looked if default is None else F.coalesce(looked, default)


def bin_ranges(col: Column, ranges: Sequence[tuple[float | None, float | None, str]],
               other: str | None = None) -> Column:
    """Closed ranges (lo, hi, label) to labels; null stays null, gaps get ``other``."""
    expr = None
    for lo, hi, label in ranges:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (col >= lo)
        if hi is not None:
            cond = cond & (col <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = expr.otherwise(F.lit(other)) if other is not None else expr
    return F.when(col.isNotNull(), expr)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]


def column_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact medians of several columns with one distributed job.

    Uses the pre-aggregated rank method of :func:`profile.exact_quantiles`
    over a long (column, value) form, so no column is buffered whole.
    """
    from sparklens.operators.profile import exact_quantiles, unpivot_values

    if not cols:
        return {}
    long = unpivot_values(df, [], cols)
    rows = exact_quantiles(long, ["variable"], "value", [0.5], ["median"]).collect()
    found = {r["variable"]: r["median"] for r in rows}
    return {c: found.get(c) for c in cols}


def column_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null value per text column, ties to the smallest."""
    from sparklens.operators.profile import unpivot_values

    if not cols:
        return {}
    long = unpivot_values(df, [], cols, cast="string").where(F.col("value").isNotNull())
    counts = long.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("c"))
    best = counts.groupBy("variable").agg(
        F.min_by("value", F.struct(-F.col("c"), F.col("value").cast("binary"))).alias("mode"))
    found = {r["variable"]: r["mode"] for r in best.collect()}
    return {c: found.get(c) for c in cols}


def impute(df: DataFrame, numeric: Sequence[str], text: Sequence[str],
           fit: DataFrame | None = None) -> DataFrame:
    """Fill numeric nulls with the exact median and text nulls with the mode.

    The fill values are one number or word per column, fitted on ``fit``
    (default: ``df`` itself) and applied as literals.
    """
    fit = df if fit is None else fit
    med = column_medians(fit, numeric)
    mode = column_modes(fit, text)
    fills = {}
    for c in numeric:
        if med[c] is not None:
            fills[c] = F.coalesce(q(c).cast("double"), F.lit(float(med[c])))
    for c in text:
        if mode[c] is not None:
            fills[c] = F.coalesce(q(c), F.lit(mode[c]))
    return df.withColumns(fills)


def one_hot_levels(df: DataFrame, cols: Sequence[str], max_levels: int = 1000) -> dict[str, list[str]]:
    """Distinct non-null levels of each text column in byte order.

    Levels become output columns, so their number is checked against
    ``max_levels`` before anything is built from them.
    """
    from sparklens.operators.profile import unpivot_values

    long = unpivot_values(df, [], cols, cast="string").where(F.col("value").isNotNull())
    per = long.groupBy("variable").agg(F.count_distinct("value").alias("k")).collect()
    for r in per:
        if r["k"] > max_levels:
            raise ValueError(f"column {r['variable']} has {r['k']} levels (> {max_levels})")
    levels = (long.distinct().groupBy("variable")
              .agg(F.array_sort(F.collect_list(F.col("value").cast("binary"))).alias("lv")).collect())
    found = {r["variable"]: [bytes(b).decode("utf-8") for b in r["lv"]] for r in levels}
    return {c: found.get(c, []) for c in cols}


def one_hot_long(df: DataFrame, id_col: str, cols: Sequence[str], drop_first: bool = True,
                 levels: Mapping[str, list[str]] | None = None) -> DataFrame:
    """Long one-hot rows (id, feature, value) with ``column_level`` names."""
    levels = dict(levels) if levels is not None else one_hot_levels(df, cols)
    structs = []
    for c in cols:
        lv = levels[c][1:] if drop_first else levels[c]
        for v in lv:
            structs.append(F.struct(F.lit(f"{c}_{v}").alias("feature"),
                                    F.coalesce((q(c) == v).cast("int"), F.lit(0)).alias("value")))
    if not structs:
        return df.sparkSession.createDataFrame([], f"{id_col} bigint, feature string, value int")
    return (df.select(q(id_col), F.explode(F.array(*structs)).alias("s"))
            .select(id_col, "s.feature", "s.value"))


def standardize_long(long: DataFrame, id_col: str, fit: DataFrame | None = None,
                     feature: str = "feature", value: str = "value") -> DataFrame:
    """Z-scores of long (id, feature, value) rows; population std, 0 scales by 1.

    The per-feature mean and std come from one grouped aggregate over the fit
    rows and are joined back; the join side has one row per feature.
    """
    fit = long if fit is None else fit
    stats = fit.groupBy(feature).agg(F.avg(value).alias("_mu"), F.stddev_pop(value).alias("_sd"))
    sd = F.when((F.col("_sd") == 0) | F.col("_sd").isNull(), F.lit(1.0)).otherwise(F.col("_sd"))
    return (long.join(stats, feature)
            .select(id_col, feature, ((F.col(value) - F.col("_mu")) / sd).alias("z")))


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep rows whose listed values are all present: non-null, non-NaN numbers
    and non-blank texts (default: every column)."""
    cols = list(cols or df.columns)
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        if types[c] == "string":
            cond = cond & ~is_blank(q(c))
        elif types[c] in ("double", "float"):
            cond = cond & q(c).isNotNull() & ~F.isnan(q(c))
        else:
            cond = cond & q(c).isNotNull()
    return df.where(cond)


def dedup_first(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Keep the first row per key by ``order`` (a grouped min_by, partial-aggregated)."""
    keys = list(keys)
    cols = [c for c in df.columns if c not in keys]
    packed = F.struct(*[q(c) for c in cols])
    return (df.groupBy(*keys).agg(F.min_by(packed, order).alias("_v"))
            .select(*keys, *[F.col("_v").getField(c).alias(c) for c in cols]))
