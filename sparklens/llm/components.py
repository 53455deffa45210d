"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklens.session import stored


#: Links that one task follows at once, about 16 MB; more are followed in rounds over all tasks.
AT_ONCE = 1_000_000


def _followed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest node that each node of these links reaches."""
    pairs = [np.column_stack([batch.column(i).to_numpy() for i in range(2)]) for batch in batches]
    node, ends = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *pairs]), return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    low = np.arange(len(node))
    while (low[a] != low[b]).any():
        x, y = low[a], low[b]
        np.minimum.at(low, np.maximum(x, y), np.minimum(x, y))
        while (low[low] != low).any():
            low = low[low]
    yield pa.record_batch([pa.array(node), pa.array(node[low])], ["node", "component"])


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node reaches: columns node, component.

    ``links`` has the columns a and b. Up to ``AT_ONCE`` links are followed by
    one task. For more, every round ties each node's larger neighbours, then
    its smaller ones, to the smallest of them, until all are tied to their
    component's smallest node. Rounds are stored, so no lineage grows and
    nothing but two numbers comes to the driver.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v"), "links")
    if edges.count() <= AT_ONCE:
        return stored(edges.coalesce(1).mapInArrow(_followed, "node long, component long"), "components")
    edges, state = stored(edges.distinct(), "links"), None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = stored(small.select("e.u", "e.v").where("u > v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = now
