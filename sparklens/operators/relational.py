"""Relational helpers: latest version per key, global row numbers, top-k.

``global_row_index`` numbers rows 1..n in a total order without a
single-partition window: the data is range-partitioned by the sort key,
each partition counts its rows, and a partition's offset is the sum of the
counts before it. The offsets table has one row per partition, a size bound
known up front, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column,
                   cols: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` value.

    Expressed as ``max_by`` in a grouped aggregate, so partial aggregation
    runs before the shuffle and a hot key never collects its rows in one
    buffer: each partial result is a single row.
    """
    keys = list(keys)
    cols = [c for c in (cols or df.columns) if c not in keys]
    packed = F.struct(*[F.col(f"`{c}`") for c in cols])
    return (df.groupBy(*keys).agg(F.max_by(packed, order).alias("_v"))
            .select(*keys, *[F.col("_v").getField(c).alias(c) for c in cols]))


def global_row_index(df: DataFrame, order: Sequence[Column], name: str = "row_index") -> DataFrame:
    """Number rows 1..n by ``order``, which must be a total order.

    The sorted, numbered data is checkpointed so the counting pass and the
    numbering pass see the same partitions.
    """
    spark = df.sparkSession
    from sparklens.session import checkpoint_dir

    checkpoint_dir(spark)
    sorted_df = (df.orderBy(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (sorted_df.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn(name, (F.col("_off") + local + 1).cast("bigint"))
            .drop("_pid", "_mid", "_off"))


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first k rows of every group by ``order`` with their 1-based rank.

    Spark plans ``row_number() <= k`` as a WindowGroupLimit, which trims each
    group to k rows before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def global_running_sums(df: DataFrame, order: Sequence[Column], cols: Sequence[str],
                        prefix: str = "cum_") -> DataFrame:
    """Running sums of ``cols`` over a total order, without a global window.

    Rows are range-partitioned and sorted by ``order``; each partition's
    running sums are offset by the totals of the partitions before it (one
    row per partition, broadcast).
    """
    from sparklens.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    sorted_df = (df.orderBy(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    tot = sorted_df.groupBy("_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offs = tot.select("_pid", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in cols])
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    out = sorted_df.join(F.broadcast(offs), "_pid")
    out = out.withColumns({f"{prefix}{c}": F.col(f"_o_{c}") + F.sum(c).over(within) for c in cols})
    return out.drop("_pid", "_mid", *[f"_o_{c}" for c in cols])


def align_by_position(a: DataFrame, b: DataFrame, key: str, order_a: Sequence[Column], order_b: Sequence[Column],
                      scope: str = "global", name: str = "Row_Index") -> DataFrame:
    """Left-join ``a`` to ``b`` on ``key`` and position.

    Each side is sorted by (key nulls first, its own order) and numbered;
    with ``scope="global"`` the numbers run over the whole side (rows of
    different keys then pair only where both numberings overlap), with
    ``scope="group"`` they restart within each key.
    """
    if scope not in ("global", "group"):
        raise ValueError("scope must be 'global' or 'group'")
    if scope == "global":
        na = global_row_index(a, [F.col(key).asc_nulls_first(), *order_a], name)
        nb = global_row_index(b, [F.col(key).asc_nulls_first(), *order_b], name)
    else:
        na = a.withColumn(name, F.row_number().over(Window.partitionBy(key).orderBy(*order_a)).cast("bigint"))
        nb = b.withColumn(name, F.row_number().over(Window.partitionBy(key).orderBy(*order_b)).cast("bigint"))
    return na.join(nb, [key, name], "left")
