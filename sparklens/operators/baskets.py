"""Market-basket mining: normalised baskets, frequent itemsets, association rules."""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_items(items: Column) -> Column:
    """Non-null items, trimmed and lower-cased, empties dropped, as a sorted set."""
    cleaned = F.transform(F.coalesce(items, F.array().cast("array<string>")), lambda x: F.lower(F.regexp_replace(x, r"^\s+|\s+$", "")))
    kept = F.filter(cleaned, lambda x: x.isNotNull() & (x != ""))
    return F.array_sort(F.array_distinct(kept))


def encode_baskets(df: DataFrame, id_col: str, items: str) -> DataFrame:
    enc = df.select(F.col(id_col), clean_items(F.col(items)).alias("items"))
    return enc.withColumn("n_items", F.size("items").cast("int"))


def min_count(min_support: float, n: int) -> int:
    """Smallest integer count c with c >= min_support * n, computed exactly."""
    return max(1, math.ceil(Decimal(str(min_support)) * n))


def frequent_itemsets(encoded: DataFrame, min_support: float = 0.1) -> DataFrame:
    """Every itemset in at least ``min_support`` of all baskets (FP-growth).

    N counts all baskets, empty ones included; the count threshold is exact.
    """
    n = encoded.count()
    need = min_count(min_support, n)
    spark = encoded.sparkSession
    schema = "items array<string>, size int, count bigint, support double"
    nonempty = encoded.where(F.size("items") > 0).select("items")
    m = nonempty.count()
    if m < need:
        return spark.createDataFrame([], schema)
    model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / m, minConfidence=1.0).fit(nonempty)
    sets = model.freqItemsets.where(F.col("freq") >= need)
    return sets.select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                       F.col("freq").cast("bigint").alias("count"), (F.col("freq") / F.lit(n)).alias("support"))


def association_rules(itemsets: DataFrame, n: int, min_confidence: float = 0.65) -> DataFrame:
    """Every antecedent/consequent split of every frequent itemset of two or more items.

    Splits are enumerated as bitmasks over the sorted items; the supports of
    both sides come from joining the itemset table (subsets of a frequent
    set are frequent). Confidence is compared on integer counts.
    """
    frac = Fraction(str(min_confidence))
    big = itemsets.where(F.col("size") >= 2)
    masks = big.withColumn("_mask", F.explode(F.sequence(F.lit(1), F.pow(F.lit(2), F.col("size")).cast("int") - 2)))
    bit = lambda i: F.col("_mask").bitwiseAND(F.pow(F.lit(2), i).cast("int"))
    ante = F.filter("items", lambda x, i: bit(i) != 0)
    cons = F.filter("items", lambda x, i: bit(i) == 0)
    splits = masks.select(ante.alias("antecedent"), cons.alias("consequent"), F.col("count").alias("n_together"))
    sup = itemsets.select(F.col("items").alias("antecedent"), F.col("count").alias("n_antecedent"))
    csup = itemsets.select(F.col("items").alias("consequent"), F.col("count").alias("n_consequent"))
    r = splits.join(sup, "antecedent").join(csup, "consequent")
    r = r.where(F.col("n_together") * frac.denominator >= F.col("n_antecedent") * frac.numerator)
    nn = F.lit(float(n))
    conf = F.col("n_together") / F.col("n_antecedent")
    a_s, c_s, s = F.col("n_antecedent") / nn, F.col("n_consequent") / nn, F.col("n_together") / nn
    return r.select(
        "antecedent", "consequent", F.col("n_together").cast("bigint").alias("n_together"),
        F.col("n_antecedent").cast("bigint").alias("n_antecedent"), a_s.alias("antecedent_support"),
        c_s.alias("consequent_support"), s.alias("support"), conf.alias("confidence"),
        (conf / c_s).alias("lift"), (s - a_s * c_s).alias("leverage"),
        F.when(F.col("n_together") == F.col("n_antecedent"), F.lit(None).cast("double"))
        .otherwise((1 - c_s) / (1 - conf)).alias("conviction"))
