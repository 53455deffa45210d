"""Shopping baskets: normalised item sets, frequent itemsets and rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparklens.operators import baskets as B
from sparklens.sources.tables import load


def basket_encode(spark: SparkSession, root: str) -> DataFrame:
    """Each basket as a sorted set of clean item names."""
    return B.encode_baskets(load(spark, root, "baskets"), "basket_id", "items")


def basket_frequent_itemsets(spark: SparkSession, root: str, min_support: float = 0.1) -> DataFrame:
    """Itemsets contained in at least 10% of all baskets."""
    return B.frequent_itemsets(basket_encode(spark, root).cache(), min_support)


def basket_rule_mining(spark: SparkSession, root: str, min_support: float = 0.1,
                       min_confidence: float = 0.65, out: str | None = None) -> DataFrame:
    """Association rules with confidence >= 0.65 among itemsets of support >= 0.1.

    With ``out`` set, the encoded baskets and the itemsets are written there.
    """
    enc = basket_encode(spark, root).cache()
    n = enc.count()
    sets = B.frequent_itemsets(enc, min_support).cache()
    if out:
        enc.write.mode("overwrite").parquet(f"{out}/encoded")
        sets.write.mode("overwrite").parquet(f"{out}/itemsets")
    return B.association_rules(sets, n, min_confidence)


BASKET_ENCODE_SQL = r"""
SELECT basket_id, items, CAST(len(items) AS INTEGER) AS n_items FROM (
  SELECT basket_id, list_sort(list_distinct(list_filter(list_transform(coalesce(items, []), lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))),
         lambda x: x IS NOT NULL AND x <> ''))) AS items FROM baskets)
"""
