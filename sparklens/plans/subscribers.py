"""Mobile subscribers with a churn label: imputation, encoding, scaling,
stratified splits and folds, ROC analysis, and the model comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.operators import clean, metrics, sampling
from sparklens.operators.profile import unpivot_values
from sparklens.sources.tables import load

ID, LABEL = "Customer_ID", "churn"
SEED = 42
TRAIN_SHARES = (0.6, 0.7, 0.8, 0.9)


def _kinds(df: DataFrame) -> tuple[list[str], list[str]]:
    return clean.numeric_columns(df, exclude=[ID, LABEL]), clean.string_columns(df, exclude=[ID, LABEL])


def impute_subscribers(df: DataFrame, fit: DataFrame | None = None) -> DataFrame:
    """Numeric nulls to the exact median, text nulls to the most frequent value.

    Columns without nulls keep their type; filled numeric columns are double.
    """
    fit = df if fit is None else fit
    numeric, text = _kinds(df)
    nulls = fit.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in numeric]).first().asDict()
    has_nulls = [c for c in numeric if nulls[c] > 0 or dict(df.dtypes)[c] == "double"]
    return clean.impute(df, has_nulls, text, fit)


def subscriber_impute(spark: SparkSession, root: str) -> DataFrame:
    """Median-filled numbers and mode-filled text for every subscriber."""
    return impute_subscribers(load(spark, root, "subscribers"))


def one_hot_rows(imputed: DataFrame) -> DataFrame:
    _, text = _kinds(imputed)
    return clean.one_hot_long(imputed, ID, text, drop_first=True)


def subscriber_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Long one-hot rows of the filled text columns, first level dropped."""
    return one_hot_rows(subscriber_impute(spark, root))


def feature_rows(imputed: DataFrame) -> DataFrame:
    """All model features as long rows (id, feature, value)."""
    numeric, _ = _kinds(imputed)
    num = unpivot_values(imputed, [ID], numeric, name="feature").select(ID, "feature", "value")
    hot = one_hot_rows(imputed).select(ID, "feature", F.col("value").cast("double").alias("value"))
    return num.unionByName(hot)


def subscriber_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores of every numeric and one-hot feature, fitted on all rows."""
    return clean.standardize_long(feature_rows(subscriber_impute(spark, root)), ID)


def subscriber_stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Class-stratified train/test membership at train shares 0.6 to 0.9."""
    df = load(spark, root, "subscribers").select(ID, LABEL)
    return sampling.stratified_splits(df, LABEL, ID, TRAIN_SHARES, SEED).select("train_size", ID, "split")


def subscriber_folds(spark: SparkSession, root: str) -> DataFrame:
    """Three class-stratified cross-validation folds."""
    df = load(spark, root, "subscribers").select(ID, LABEL)
    return sampling.stratified_folds(df, LABEL, ID, 3, SEED).select(ID, "fold")


def subscriber_feature_roc(spark: SparkSession, root: str, score: str = "eqpdays") -> DataFrame:
    """ROC curve and exact AUC of one numeric column used as a churn score."""
    return metrics.roc_points(load(spark, root, "subscribers"), LABEL, score, 1)


# ---------------------------------------------------------------- SQL stating each result

SUBSCRIBER_NUMERIC = ["months", "adults", "hnd_price", "lor", "numbcars", "forgntvl", "eqpdays", "rev_Mean",
                      "mou_Mean", "totmrc_Mean", "change_mou", "change_rev"]
SUBSCRIBER_TEXT = ["marital", "new_cell", "ownrent", "dwlltype", "dwllsize", "infobase", "HHstatin", "ethnic",
                   "kid0_2", "kid3_5", "kid6_10", "kid11_15", "kid16_17", "creditcd"]
SUBSCRIBER_COLUMNS = [ID, "months", "marital", "adults", "hnd_price", "new_cell", "ownrent", "dwlltype", "lor",
                      "dwllsize", "infobase", "numbcars", "HHstatin", "forgntvl", "ethnic", "kid0_2", "kid3_5",
                      "kid6_10", "kid11_15", "kid16_17", "creditcd", "eqpdays", "rev_Mean", "mou_Mean",
                      "totmrc_Mean", "change_mou", "change_rev", LABEL]


def _impute_select() -> str:
    out = []
    for c in SUBSCRIBER_COLUMNS:
        if c == "months":
            out.append("months")
        elif c in SUBSCRIBER_NUMERIC:
            out.append(f"coalesce({c}, (SELECT median({c}) FROM subscribers)) AS {c}")
        elif c in SUBSCRIBER_TEXT:
            out.append(f"coalesce({c}, (SELECT {c} FROM subscribers WHERE {c} IS NOT NULL GROUP BY {c} "
                       f"ORDER BY count(*) DESC, {c} LIMIT 1)) AS {c}")
        else:
            out.append(c)
    return ", ".join(out)


IMPUTED_CTE = f"imputed AS (SELECT {_impute_select()} FROM subscribers)"

SUBSCRIBER_IMPUTE_SQL = f"WITH {IMPUTED_CTE} SELECT * FROM imputed"


def _one_hot_cte() -> str:
    parts = []
    for c in SUBSCRIBER_TEXT:
        parts.append(f"""SELECT i.{ID}, '{c}_' || l.v AS feature, CAST(coalesce(i.{c} = l.v, false) AS INTEGER) AS value
  FROM imputed i CROSS JOIN (SELECT DISTINCT {c} AS v FROM imputed WHERE {c} IS NOT NULL
    AND {c} > (SELECT min({c}) FROM imputed)) l""")
    return "hot AS (" + "\nUNION ALL ".join(parts) + ")"


SUBSCRIBER_ONE_HOT_SQL = f"WITH {IMPUTED_CTE}, {_one_hot_cte()} SELECT * FROM hot"

SUBSCRIBER_STANDARDIZE_SQL = f"""
WITH {IMPUTED_CTE}, {_one_hot_cte()},
num AS ({" UNION ALL ".join(f"SELECT {ID}, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM imputed" for c in SUBSCRIBER_NUMERIC)}),
feat AS (SELECT * FROM num UNION ALL SELECT {ID}, feature, CAST(value AS DOUBLE) FROM hot),
st AS (SELECT feature, avg(value) AS mu, stddev_pop(value) AS sd FROM feat GROUP BY feature)
SELECT f.{ID}, f.feature, (f.value - st.mu) / CASE WHEN st.sd = 0 OR st.sd IS NULL THEN 1 ELSE st.sd END AS z
FROM feat f JOIN st ON f.feature = st.feature
"""

SUBSCRIBER_FEATURE_ROC_SQL = """
WITH d AS (SELECT CAST(eqpdays AS DOUBLE) AS t, churn FROM subscribers WHERE eqpdays IS NOT NULL),
g AS (SELECT t, sum(CASE WHEN churn = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN churn = 1 THEN 0 ELSE 1 END) AS neg
      FROM d GROUP BY t),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM g),
c AS (SELECT t, pos, neg, sum(pos) OVER (ORDER BY t DESC ROWS UNBOUNDED PRECEDING) AS cp,
        sum(neg) OVER (ORDER BY t DESC ROWS UNBOUNDED PRECEDING) AS cn FROM g),
auc AS (SELECT sum(neg * (cp - pos + pos / 2.0)) / (max(P) * max(N)) AS auc FROM c, tot)
SELECT t AS threshold, cp / P AS tpr, cn / N AS fpr, auc FROM c, tot, auc
UNION ALL SELECT NULL, 0.0, 0.0, auc FROM auc
"""
