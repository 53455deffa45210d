"""Exact k-nearest neighbours without comparing all pairs.

Space is cut into cells of about a thousand points each, always across the
side on which the points spread most. Every point first takes the k nearest of
its own cell. Where the ball around it up to the k-th of them reaches into
other cells, it also asks those. So every point that can be among the k nearest
is examined and the result is exact, ties included, while a point travels only
to the few cells around it.

The cuts are chosen from a bounded part of the points. They decide which cell
does the work and never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparklens.session import stored

#: Points that choose the cuts, and distances that are held at once.
CHOOSING, HELD = 100_000, 1 << 20


@dataclass(frozen=True)
class Cells:
    """A binary tree of cuts: node i has the children 2i + 1 (below its cut) and 2i + 2."""

    axis: np.ndarray
    cut: np.ndarray

    @classmethod
    def choose(cls, points: np.ndarray, levels: int) -> Cells:
        axis, cut = np.zeros(2 ** levels - 1, np.int64), np.zeros(2 ** levels - 1)
        parts = {0: points}
        for node in range(len(axis)):
            part = parts.pop(node)
            if len(part):
                axis[node] = np.argmax(np.ptp(part, axis=0))
                cut[node] = np.median(part[:, axis[node]])
            above = part[:, axis[node]] >= cut[node]
            parts[2 * node + 1], parts[2 * node + 2] = part[~above], part[above]
        return cls(axis, cut)

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node, every = np.zeros(len(points), np.int64), np.arange(len(points))
        while len(node) and node[0] < len(self.axis):
            node = 2 * node + 1 + (points[every, self.axis[node]] >= self.cut[node])
        return node

    def within(self, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (point, cell) of all cells that hold places up to the squared distance ``reach``."""
        at, node = np.arange(len(points)), np.zeros(len(points), np.int64)
        gaps = np.zeros(points.shape)
        while len(node) and node[0] < len(self.axis):
            axis = self.axis[node]
            gap = points[at, axis] - self.cut[node]
            far = gaps.copy()
            far[np.arange(len(at)), axis] = gap
            meets = ~(_squares(far) > reach[at])
            at, gaps = np.append(at, at[meets]), np.concatenate([gaps, far[meets]])
            node = np.append(2 * node + 1 + (gap >= 0), (2 * node + 1 + (gap < 0))[meets])
        return at, node


def _squares(gaps: np.ndarray) -> np.ndarray:
    """Sums of squares over the last axis, added in the order of the features."""
    total = np.zeros(gaps.shape[:-1])
    for j in range(gaps.shape[-1]):
        total += gaps[..., j] * gaps[..., j]
    return total


def _nearest(queries: np.ndarray, ids: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, squared distance) of the k nearest points of each query, by distance and id."""
    order = np.argsort(ids, kind="stable")
    ids, points = ids[order], points[order]
    k = min(k, len(ids))
    found = [(np.zeros(0, np.int64), ids[:0], np.zeros(0))]
    step = max(1, HELD // max(1, len(ids)))
    for start in range(0, len(queries) if k else 0, step):
        some = queries[start:start + step]
        apart = np.zeros((len(some), len(ids)))
        for j in range(points.shape[1]):
            gap = some[:, j, None] - points[None, :, j]
            gap *= gap
            apart += gap
        row, at = np.nonzero(~(apart > np.partition(apart, k - 1, axis=1)[:, k - 1:k]))
        apart = apart[row, at]
        order = np.lexsort((at, apart, row))
        row, at, apart = row[order], at[order], apart[order]
        first = np.searchsorted(row, row)
        keep = np.arange(len(row)) - first < k
        found.append((row[keep] + start, ids[at[keep]], apart[keep]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _columns(table: pa.Table | pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    return np.column_stack([table.column(name).to_numpy() for name in names])


def knn(points: DataFrame, id_col: str, features: Sequence[str], k: int, target_per_cell: int = 1024) -> DataFrame:
    """k nearest points of every point (itself included at distance 0).

    Identical feature rows are first collapsed into one location carrying its
    k smallest ids, so repeated points never make a hot cell that is compared
    with itself. The k nearest points of a point lie in the k nearest
    locations ordered by (distance, smallest id): every location ahead of a
    point's location holds at least one point ahead of it. Returns (qid,
    nid, dist2, rank) with rank 1..min(k, n).
    """
    features = list(features)
    cols = [F.col(f).cast("double").alias(f) for f in features]
    pts = points.select(F.col(id_col).alias("_id"), *cols)
    locs = pts.groupBy(*features).agg(F.min("_id").alias("_lid"),
                                      F.slice(F.array_sort(F.collect_list("_id")), 1, k).alias("_ids"))
    locs = stored(locs, "locations")
    near = _knn_distinct(locs.select("_lid", *features), "_lid", features, k, target_per_cell)
    members = pts.join(locs.select(*features, "_lid"), features).select(F.col("_id").alias("qid"), "_lid")
    cand = (near.select(F.col("qid").alias("_lid"), F.col("nid").alias("_nlid"), "dist2")
            .join(locs.select(F.col("_lid").alias("_nlid"), "_ids"), "_nlid")
            .select("_lid", "dist2", F.explode("_ids").alias("nid")))
    both = members.join(cand, "_lid")
    w = Window.partitionBy("qid").orderBy("dist2", "nid")
    ranked = both.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("qid", "nid", "dist2", "rank")


def _knn_distinct(points: DataFrame, id_col: str, features: Sequence[str], k: int, target_per_cell: int) -> DataFrame:
    """Search by cells for the k nearest of every point; see :func:`knn`."""
    names = [f"x{j}" for j in range(len(features))]
    pts = points.select(F.col(id_col).alias("id"), *[F.col(f).alias(x) for f, x in zip(features, names, strict=True)]).where("id is not null")
    n = pts.count()
    some = pts.where(F.pmod(F.xxhash64("id"), F.lit(n // CHOOSING + 1)) == 0).select(*names).toPandas().to_numpy(np.float64)
    cells = Cells.choose(some, max(0, math.ceil(math.log2(max(1, n) / target_per_cell))))
    kind = pts.schema["id"].dataType.simpleString()
    place = ", ".join(f"{x} double" for x in names)

    def deal(batches):
        for batch in batches:
            yield batch.append_column("cell", pa.array(cells.of(_columns(batch, names))))

    def inside(cell: pa.Table) -> pa.Table:
        """Each point's nearest in its own cell, and the other cells that may have nearer ones."""
        ids, x = cell.column("id").to_numpy(), _columns(cell, names)
        query, near, apart = _nearest(x, ids, x, k)
        each = min(k, len(ids))
        if each == k:
            reach = apart[k - 1::k]
        else:  # too few here: any k points bound the distance
            _, _, far = _nearest(x, np.arange(len(some)), some, k)
            reach = far[k - 1::k] if len(some) >= k else np.full(len(ids), np.inf)
        at, other = cells.within(x, reach)
        away = other != cell.column("cell")[0].as_py()
        at, other = at[away], other[away]
        order = np.argsort(at, kind="stable")
        starts = np.searchsorted(at[order], np.arange(len(ids) + 1)).astype(np.int32)
        ends = np.arange(0, len(query) + 1, each, dtype=np.int32)
        lists = [pa.ListArray.from_arrays(ends, pa.array(near)), pa.ListArray.from_arrays(ends, pa.array(apart)), pa.ListArray.from_arrays(starts, pa.array(other[order]))]
        return pa.table([cell.column("id"), *[cell.column(c) for c in names], pa.array(reach), *lists], names=["id", *names, "reach", "near", "apart", "others"])

    def across(asking: pa.Table, cell: pa.Table) -> pa.Table:
        """The nearest in this cell for points of other cells, as far as they reach."""
        query, near, apart = _nearest(_columns(asking, names), cell.column("id").to_numpy(), _columns(cell, names), k)
        keep = ~(apart > asking.column("reach").to_numpy()[query])
        return pa.table([asking.column("id").take(pa.array(query[keep])), pa.array(near[keep]), pa.array(apart[keep])], names=["qid", "nid", "dist2"])

    dealt = pts.mapInArrow(deal, f"id {kind}, {place}, cell long")
    own = stored(dealt.groupBy("cell").applyInArrow(inside, f"id {kind}, {place}, reach double, near array<{kind}>, apart array<double>, others array<long>"), "neighbours")
    asking = own.select("id", *names, "reach", F.explode("others").alias("cell"))
    more = asking.groupBy("cell").cogroup(dealt.groupBy("cell")).applyInArrow(across, f"qid {kind}, nid {kind}, dist2 double")
    found = own.select(F.col("id").alias("qid"), F.explode(F.arrays_zip("near", "apart")).alias("n")).select("qid", F.col("n.near").alias("nid"), F.col("n.apart").alias("dist2"))
    w = Window.partitionBy("qid").orderBy("dist2", "nid")
    return found.unionAll(more).withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def knn_vote(neigh: DataFrame, labels: DataFrame, id_col: str, label: str) -> DataFrame:
    """Majority label of each query's neighbours; ties to the smallest label."""
    lab = labels.select(F.col(id_col).alias("nid"), F.col(label).alias("_lab"))
    votes = neigh.join(lab, "nid").groupBy("qid", "_lab").agg(F.count(F.lit(1)).alias("_v"))
    return votes.groupBy("qid").agg(
        F.min_by("_lab", F.struct(-F.col("_v"), F.col("_lab").cast("binary"))).alias("predicted"))


def knn_mean(neigh: DataFrame, labels: DataFrame, id_col: str, label: str) -> DataFrame:
    lab = labels.select(F.col(id_col).alias("nid"), F.col(label).cast("double").alias("_lab"))
    return neigh.join(lab, "nid").groupBy("qid").agg(F.avg("_lab").alias("prediction"))
