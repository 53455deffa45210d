"""Telecom customers with a churn label: profiling, sampling, splits, models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklens.operators import clean, metrics, models, sampling
from sparklens.sources.tables import load

CROSSTAB_VARIABLES = ["gender", "SeniorCitizen", "Partner", "Dependents", "InternetService", "PaperlessBilling"]
FEATURES = ["SeniorCitizen", "Partner", "PhoneService", "DeviceProtection", "OnlineSecurity", "OnlineBackup",
            "TechSupport", "PaperlessBilling", "tenure", "MonthlyCharges", "TotalCharges"]
YES_NO = ["Partner", "PhoneService", "DeviceProtection", "OnlineSecurity", "OnlineBackup", "TechSupport",
          "PaperlessBilling"]
# Encoding of the yes/no service answers; "no service" answers count as No.
YES_NO_CODES = {"Yes": 1, "No": 0, "No internet service": 0, "No phone service": 0}
CHURN_CODES = {"Yes": 1, "No": 0}
PHONE_CODES = {"Yes": 1, "No": 0, "No phone service": 0}
INTERNET_CODES = {"Yes": 1, "No": 0, "No internet service": 0}
GENDER_CODES = {"Male": 1, "Female": 0}
DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def telco_churn_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Counts of Churn against each attribute with row and overall percentages.

    Every row adds an indicator for each observed Churn level, so the empty
    (value, churn) cells appear as zeros without joining a grid.
    """
    df = load(spark, root, "telco_customers")
    churn_levels = [r[0] for r in df.select("Churn").distinct().collect()]
    cells = []
    for v in CROSSTAB_VARIABLES:
        for c in churn_levels:
            hit = F.col("Churn").isNull() if c is None else (F.col("Churn") == c)
            cells.append(F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("value"),
                                  F.lit(c).alias("churn"), F.coalesce(hit, F.lit(False)).cast("long").alias("_hit")))
    ex = df.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    counts = ex.groupBy("variable", "value", "churn").agg(F.sum("_hit").alias("count"))
    total = df.count()
    wv = Window.partitionBy("variable", "value")
    return counts.select("variable", "value", "churn", "count",
                         (100.0 * F.col("count") / F.sum("count").over(wv)).alias("pct_row"),
                         (100.0 * F.col("count") / F.lit(total)).alias("pct_total"))


def telco_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct values, their number and null presence per text column."""
    from sparklens.operators.profile import unpivot_values

    df = load(spark, root, "telco_customers")
    cols = clean.string_columns(df, exclude=["customerID"])
    long = unpivot_values(df, [], cols, name="column", cast="string")
    nulls = long.groupBy("column").agg(F.max(F.col("value").isNull()).alias("has_null"))
    vals = (long.where(F.col("value").isNotNull()).distinct().groupBy("column")
            .agg(F.array_sort(F.collect_list("value")).alias("values")))
    out = nulls.join(vals, "column", "left").withColumn("values", F.coalesce("values", F.array().cast("array<string>")))
    return out.select("column", F.size("values").cast("bigint").alias("n_distinct"), "values", "has_null")


def telco_sample_rows(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Exactly ten customers drawn reproducibly from a seed."""
    df = load(spark, root, "telco_customers")
    return sampling.sample_n(df, 10, "customerID", seed).select("customerID", "tenure", "MonthlyCharges", "Churn")


def telco_train_test_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A 70/30 shuffle split with exactly ceil(0.3 n) test customers."""
    df = load(spark, root, "telco_customers").select("customerID")
    return sampling.exact_split(df, "customerID", 0.3, seed).select("customerID", "split")


def churn_features(spark: SparkSession, root: str) -> DataFrame:
    """Numeric churn features: yes/no answers as 1/0, charges parsed, label 1/0.

    Rows with any missing or unparsable feature or label are dropped.
    """
    df = load(spark, root, "telco_customers")
    enc = {c: clean.recode(F.col(c), YES_NO_CODES).cast("double") for c in YES_NO}
    enc.update({
        "SeniorCitizen": F.col("SeniorCitizen").cast("double"),
        "tenure": F.col("tenure").cast("double"),
        "MonthlyCharges": F.col("MonthlyCharges").cast("double"),
        "TotalCharges": F.col("TotalCharges").try_cast("double"),
        "label": clean.recode(F.col("Churn"), CHURN_CODES).cast("int"),
    })
    out = df.select("customerID", *[e.alias(k) for k, e in enc.items()])
    return out.dropna(subset=FEATURES + ["label"])


def telco_churn_features(spark: SparkSession, root: str) -> DataFrame:
    """All customer attributes as numbers, for churn models of any kind.

    Answers become 1 or 0, and each internet service a column of its own. Any
    other answer counts as missing, as do charges that are no decimal number.
    Customers with a missing value are dropped.
    """
    df = load(spark, root, "telco_customers")
    code = lambda c, codes: clean.recode(F.col(c), codes).cast("int").alias(c)
    has = lambda level: F.coalesce(F.col("InternetService") == level, F.lit(False)).cast("int").alias(f"InternetService_{level.replace(' ', '_')}")
    charges = F.when(F.col("TotalCharges").rlike(DECIMAL), F.trim("TotalCharges").try_cast("double"))
    out = df.select(
        "customerID", code("gender", GENDER_CODES), F.col("SeniorCitizen").cast("int"), code("Partner", CHURN_CODES),
        code("Dependents", CHURN_CODES), F.col("tenure").cast("int"), code("PhoneService", CHURN_CODES),
        code("MultipleLines", PHONE_CODES), has("DSL"), has("Fiber optic"), has("No"),
        *[code(c, INTERNET_CODES) for c in ("OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport",
                                            "StreamingTV", "StreamingMovies")],
        code("PaperlessBilling", CHURN_CODES), F.col("MonthlyCharges").cast("double"), charges.alias("TotalCharges"),
        code("Churn", CHURN_CODES))
    return out.dropna()


def telco_tree_rules(spark: SparkSession, root: str) -> DataFrame:
    """A depth-3 Gini churn tree fitted on all rows, as leaf rules with counts."""
    df = churn_features(spark, root).cache()
    model = models.gini_tree("features", "label", 3).fit(models.assemble(df, FEATURES))
    leaves = models.tree_leaves(model, FEATURES)
    counted = df.select(models.leaf_column(leaves).alias("leaf"), "label").groupBy("leaf").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").cast("bigint").alias("n_churn"))
    rules = spark.createDataFrame([(i, [models.condition_text(c) for c in leaf["conditions"]])
                                   for i, leaf in enumerate(leaves)], "leaf int, conditions array<string>")
    out = rules.join(counted, "leaf", "left").na.fill(0, ["n", "n_churn"])
    return out.select("leaf", "conditions", "n", "n_churn",
                      F.when(F.col("n_churn") * 2 > F.col("n"), 1).otherwise(0).alias("predicted"))


def telco_churn_models(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Tree and logistic regression fitted on the training 70%, scored on the test 30%."""
    df = churn_features(spark, root)
    split = sampling.exact_split(df, "customerID", 0.3, seed)
    data = models.assemble(split, FEATURES).cache()
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    n_train = train.count()
    tree = models.gini_tree("features", "label", 3).fit(train)
    logit = models.logistic_c("features", "label", 1.0, n_train).fit(train)
    scored = (tree.transform(test).select(F.lit("tree").alias("model"), "label", "prediction")
              .unionByName(logit.transform(test).select(F.lit("logistic").alias("model"), "label", "prediction")))
    scored = scored.withColumn("prediction", F.col("prediction").cast("int"))
    return metrics.binary_report(scored, "label", "prediction", ["model"])


# ---------------------------------------------------------------- SQL stating each result

def _crosstab_sql() -> str:
    long = "\nUNION ALL ".join(
        f"SELECT '{v}' AS variable, CAST({v} AS VARCHAR) AS value, Churn FROM telco_customers" for v in CROSSTAB_VARIABLES)
    return f"""
WITH long AS ({long}),
vals AS (SELECT DISTINCT variable, value FROM long),
ch AS (SELECT DISTINCT Churn AS churn FROM telco_customers),
c AS (SELECT v.variable, v.value, ch.churn,
        (SELECT count(*) FROM long l WHERE l.variable = v.variable AND l.value IS NOT DISTINCT FROM v.value
           AND l.Churn IS NOT DISTINCT FROM ch.churn) AS count
      FROM vals v CROSS JOIN ch)
SELECT variable, value, churn, count,
       100.0 * count / sum(count) OVER (PARTITION BY variable, value) AS pct_row,
       100.0 * count / (SELECT count(*) FROM telco_customers) AS pct_total
FROM c
"""


TELCO_CHURN_CROSSTAB_SQL = _crosstab_sql()

def _features_sql() -> str:
    code = lambda c, *no: f"CASE WHEN {c} = 'Yes' THEN 1 WHEN {c} IN ('No'{''.join(f', {n!r}' for n in no)}) THEN 0 END AS {c}"
    net = ", ".join(code(c, "No internet service") for c in ("OnlineSecurity", "OnlineBackup", "DeviceProtection",
                                                            "TechSupport", "StreamingTV", "StreamingMovies"))
    has = ", ".join(f"CASE WHEN InternetService = '{v}' THEN 1 ELSE 0 END AS InternetService_{v.replace(' ', '_')}"
                    for v in ("DSL", "Fiber optic", "No"))
    return f"""
WITH f AS (
  SELECT customerID, CASE gender WHEN 'Male' THEN 1 WHEN 'Female' THEN 0 END AS gender, SeniorCitizen, {code("Partner")},
         {code("Dependents")}, tenure, {code("PhoneService")}, {code("MultipleLines", "No phone service")}, {has}, {net},
         {code("PaperlessBilling")}, MonthlyCharges, TRY_CAST(trim(TotalCharges) AS DOUBLE) AS TotalCharges, {code("Churn")}
  FROM telco_customers)
SELECT * FROM f WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(MonthlyCharges) AND NOT isnan(TotalCharges)
"""


TELCO_CHURN_FEATURES_SQL = _features_sql()

TELCO_TEXT = ["gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
              "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
              "PaperlessBilling", "TotalCharges", "Churn"]


def distinct_values_sql(columns: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{c}' AS \"column\", CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct, "
        f"coalesce(list(DISTINCT {c} ORDER BY {c}) FILTER (WHERE {c} IS NOT NULL), []) AS \"values\", "
        f"bool_or({c} IS NULL) AS has_null FROM telco_customers" for c in columns)


TELCO_DISTINCT_VALUES_SQL = distinct_values_sql(TELCO_TEXT)
