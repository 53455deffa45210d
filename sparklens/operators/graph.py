"""Graph work over tables: hex-maze edges, nearest targets, cheapest paths.

Cells are ``(grid_id, row, col, kind)``; node ids are ``row * C + col``
with C the grid's column count. Hex neighbours follow the column parity of
an "even-q" offset layout.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklens.session import checkpoint_dir

# Cost of entering a cell, by kind; obstacles cannot be entered or left.
ENTRY_COST = {"empty": 1.0, "entry": 1.0, "treasure": 1.0, "reward1": 0.5, "reward2": 0.5,
              "trap1": 4.0, "trap2": 4.0, "trap3": 4.0, "trap4": 4.0}
DEFAULT_COST = 1.0
BLOCKED = "obstacle"
# Row and column offsets of the six neighbours: shared, even columns, odd columns.
SHARED_OFFSETS = [(-1, 0), (1, 0), (0, -1), (0, 1)]
EVEN_COL_OFFSETS = [(-1, -1), (-1, 1)]
ODD_COL_OFFSETS = [(1, -1), (1, 1)]
# Route searches work on one area of a graph at a time: squares of cells, or runs of node ids.
AREA_SIDE = 128
AREA_NODES = AREA_SIDE * AREA_SIDE


def dense_cells(cells: DataFrame) -> DataFrame:
    """Every cell of every grid (R x C from the largest row and column).

    Cells absent from the table are empty; repeated rows collapse. A small
    file can hold millions of cells, so its size says nothing about whether
    they fit into a broadcast: the join names its method.
    """
    known = cells.select("grid_id", "row", "col", "kind").dropDuplicates(["grid_id", "row", "col"])
    size = known.groupBy("grid_id").agg((F.max("row") + 1).alias("R"), (F.max("col") + 1).alias("C"))
    allc = (size.withColumn("row", F.explode(F.sequence(F.lit(0), F.col("R") - 1)))
            .withColumn("col", F.explode(F.sequence(F.lit(0), F.col("C") - 1))))
    out = allc.join(known.hint("merge"), ["grid_id", "row", "col"], "left").withColumn("kind", F.coalesce("kind", F.lit("empty")))
    return out.withColumn("node", (F.col("row") * F.col("C") + F.col("col")).cast("bigint"))


def entry_cost(kind: Column) -> Column:
    pairs = []
    for k, v in ENTRY_COST.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), kind), F.lit(DEFAULT_COST))


def area_of(row: Column, col: Column, width: Column) -> Column:
    """The number of the square of ``AREA_SIDE`` x ``AREA_SIDE`` cells that holds a cell."""
    across = F.ceil(width / AREA_SIDE)
    return (F.floor(row / AREA_SIDE) * across + F.floor(col / AREA_SIDE)).cast("bigint")


def hex_edges(cells: DataFrame, areas: bool = False) -> DataFrame:
    """Directed edges between open neighbours weighted by the entered cell's cost.

    With ``areas``, also the areas of both cells, as :func:`shortest_paths` uses them.
    """
    d = dense_cells(cells).where(F.col("kind") != BLOCKED)
    offs = lambda lst: F.array(*[F.struct(F.lit(a).alias("dr"), F.lit(b).alias("dc")) for a, b in lst])
    parity = F.when(F.col("col") % 2 == 0, offs(SHARED_OFFSETS + EVEN_COL_OFFSETS)).otherwise(
        offs(SHARED_OFFSETS + ODD_COL_OFFSETS))
    area = area_of(F.col("row"), F.col("col"), F.col("C"))
    src = d.select("grid_id", "row", "col", F.col("node").alias("src"), area.alias("src_area"), F.explode(parity).alias("o"))
    src = src.select("grid_id", "src", "src_area", (F.col("row") + F.col("o.dr")).alias("row"), (F.col("col") + F.col("o.dc")).alias("col"))
    dst = d.select("grid_id", "row", "col", F.col("node").alias("dst"), area.alias("dst_area"), entry_cost(F.col("kind")).alias("weight"))
    edges = src.join(dst.hint("merge"), ["grid_id", "row", "col"])
    return edges.select("grid_id", "src", "dst", "weight", *(["src_area", "dst_area"] if areas else []))


def cube_coords(df: DataFrame) -> DataFrame:
    """x = col, z = row - (col + col mod 2) / 2 (y = -x - z is implied)."""
    return df.withColumn("x", F.col("col").cast("bigint")).withColumn(
        "z", (F.col("row") - F.floor((F.col("col") + F.col("col") % 2) / 2)).cast("bigint"))


def hex_distance(x1: Column, z1: Column, x2: Column, z2: Column) -> Column:
    dx, dz = x1 - x2, z1 - z2
    return ((F.abs(dx) + F.abs(dz) + F.abs(dx + dz)) / 2).cast("double")


def nearest_target(cells: DataFrame, targets: DataFrame, block: int = 8) -> DataFrame:
    """Nearest target of every cell by hex distance, ties to the smaller node id.

    Hex distance is the L-infinity distance in cube coordinates, so all
    targets within distance D of a cell lie in the box |dx| <= D, |dz| <= D.
    Targets are bucketed into blocks of ``block`` x ``block`` cube units.
    Round one finds an upper bound D from the nearest block rings that hold a
    target; round two joins every block meeting the box of radius D. Cells
    and targets carry (grid_id, node, x, z).
    """
    spark = cells.sparkSession
    bx = lambda c: F.floor(F.col(c) / block).cast("bigint")
    tb = targets.select("grid_id", F.col("node").alias("t_node"), F.col("x").alias("tx"), F.col("z").alias("tz"),
                        bx("x").alias("bx"), bx("z").alias("bz")).cache()
    q = cells.join(targets.select("grid_id").distinct(), "grid_id", "left_semi").select(
        "grid_id", "node", "x", "z", bx("x").alias("qbx"), bx("z").alias("qbz"))
    bounds = None
    pending = q
    r = 1
    while True:
        ring = F.sequence(F.lit(-r), F.lit(r))
        cand = (pending.withColumn("_dbx", F.explode(ring)).withColumn("_dbz", F.explode(ring))
                .withColumn("bx", F.col("qbx") + F.col("_dbx")).withColumn("bz", F.col("qbz") + F.col("_dbz")))
        found = (cand.join(tb, ["grid_id", "bx", "bz"])
                 .groupBy("grid_id", "node").agg(F.min(hex_distance(F.col("x"), F.col("z"), F.col("tx"), F.col("tz"))).alias("D")))
        found = found.checkpoint(eager=True)
        bounds = found if bounds is None else bounds.unionByName(found)
        pending = pending.join(found, ["grid_id", "node"], "left_anti").checkpoint(eager=True)
        if pending.isEmpty():
            break
        r *= 2
    q2 = q.join(bounds, ["grid_id", "node"])
    lo = lambda c: F.floor((F.col(c) - F.col("D")) / block).cast("bigint")
    hi = lambda c: F.floor((F.col(c) + F.col("D")) / block).cast("bigint")
    q2 = (q2.withColumn("bx", F.explode(F.sequence(lo("x"), hi("x"))))
          .withColumn("bz", F.explode(F.sequence(lo("z"), hi("z")))))
    near = q2.join(tb, ["grid_id", "bx", "bz"]).withColumn(
        "distance", hex_distance(F.col("x"), F.col("z"), F.col("tx"), F.col("tz"))).where(F.col("distance") <= F.col("D"))
    best = near.groupBy("grid_id", "node").agg(F.min(F.struct("distance", "t_node")).alias("b"))
    return best.select("grid_id", F.col("node").alias("cell"), F.col("b.t_node").alias("nearest"),
                       F.col("b.distance").alias("distance"))


_REACHED = "node array<bigint>, cost array<double>, hops array<bigint>, prev array<bigint>, prev_area array<bigint>"
_KEY = ["grid_id", "source", "area"]


def _spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Carry the costs that arrived in an area on to all of its nodes, and list those that leave it."""
    for batch in batches:
        made = []
        for r in batch.itertuples(index=False):
            links: dict[int, list] = {}
            for src, *link in zip(r.src.tolist(), r.dst.tolist(), r.weight.tolist(), r.dst_area.tolist()):
                links.setdefault(src, []).append(link)
            best = {}
            if r.node is not None:
                best = dict(zip(r.node.tolist(), zip(r.cost.tolist(), r.hops.tolist(), r.prev.tolist(), r.prev_area.tolist())))
            heap, leaving = [], {}

            def reach(node: int, found: tuple) -> None:
                old = best.get(node)
                if old is None or found < old:
                    best[node] = found
                    if old is None or found[:2] < old[:2]:
                        heapq.heappush(heap, (*found[:2], node))

            for node, *found in zip(r.new_node.tolist(), r.new_cost.tolist(), r.new_hops.tolist(), r.new_prev.tolist(), r.new_prev_area.tolist()):
                reach(node, tuple(found))
            while heap:
                cost, hops, node = heapq.heappop(heap)
                if (cost, hops) != best[node][:2]:
                    continue
                for dst, weight, area in links.get(node, ()):
                    found = (cost + weight, hops + 1, node, r.area)
                    if area == r.area:
                        reach(dst, found)
                    elif (dst, area) not in leaving or found < leaving[dst, area]:
                        leaving[dst, area] = found
            made.append((r.grid_id, r.source, r.area, list(best), *map(list, zip(*best.values())),
                         [area for _, area in leaving], [node for node, _ in leaving],
                         *(list(map(list, zip(*leaving.values()))) or [[], [], [], []])))
        yield pd.DataFrame(made, columns=[*_KEY, "node", "cost", "hops", "prev", "prev_area", "to_area", "to_node", "to_cost", "to_hops",
                                          "to_prev", "to_prev_area"])


def _walk_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every wanted node: the part of its route inside the area, and the node before that part."""
    for batch in batches:
        made = []
        for r in batch.itertuples(index=False):
            before = dict(zip(r.node.tolist(), zip(r.prev.tolist(), r.prev_area.tolist())))
            for at in r.wanted.tolist():
                part, (prev, area) = [at], before[at]
                while area == r.area:
                    part.append(prev)
                    prev, area = before[prev]
                made.append((r.grid_id, r.source, at, part[::-1], prev))
        yield pd.DataFrame(made, columns=["grid_id", "source", "at", "part", "prev"])


def shortest_paths(edges: DataFrame, sources: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Cheapest directed paths from every source to every reachable node, or to the reachable ``targets``.

    The graph is searched area by area. An area takes the costs that arrive
    at its border, spreads them over its nodes, and passes on those that
    leave it; all areas with arrivals work at once. So the number of rounds
    follows the areas that a route crosses, not its nodes, and no task holds
    more than one area of a graph. Weights must be positive.

    Nodes keep only the node before them. At the end each route is put
    together from its parts per area. Among equally cheap routes the one
    with the fewest nodes wins, then the one through the smaller node.

    ``edges`` (grid_id, src, dst, weight) may name the areas of their ends in
    src_area and dst_area, and ``sources`` (grid_id, source) theirs in area;
    otherwise an area is a run of node ids. ``targets`` has grid_id and node.
    Returns grid_id, source, node, cost and path.
    """
    checkpoint_dir(edges.sparkSession)
    if "src_area" not in edges.columns:
        run = lambda c: F.floor(F.col(c) / AREA_NODES)
        edges = edges.withColumns({"src_area": run("src"), "dst_area": run("dst")})
        sources = sources.withColumn("area", run("source"))
    links = (edges.groupBy("grid_id", F.col("src_area").alias("area"))
             .agg(F.collect_list(F.struct("src", "dst", "weight", "dst_area")).alias("e"))
             .select("grid_id", "area", "e.src", "e.dst", "e.weight", "e.dst_area").checkpoint(eager=True))
    arrivals = sources.select(*_KEY, F.struct(F.col("source").alias("node"), F.lit(0.0).alias("cost"), F.lit(0).cast("bigint").alias("hops"),
                                              F.lit(-1).cast("bigint").alias("prev"), F.lit(-1).cast("bigint").alias("prev_area")).alias("a"))
    kinds = {f.name: f.dataType.simpleString() for f in arrivals.schema}
    key = ", ".join(f"{c} {kinds[c]}" for c in _KEY)
    out = ", ".join(f"to_{c} array<{'double' if c == 'cost' else 'bigint'}>" for c in ("area", "node", "cost", "hops", "prev", "prev_area"))
    reached = edges.sparkSession.createDataFrame([], f"{key}, {_REACHED}")
    while True:
        new = arrivals.groupBy(*_KEY).agg(F.collect_list("a").alias("a")).select(
            *_KEY, *[F.col(f"a.{c}").alias(f"new_{c}") for c in ("node", "cost", "hops", "prev", "prev_area")])
        work = new.join(links, ["grid_id", "area"]).join(reached, _KEY, "left")
        done = work.mapInPandas(_spread, f"{key}, {_REACHED}, {out}").checkpoint(eager=True)
        if done.isEmpty():
            break
        reached = reached.join(done.select(*_KEY), _KEY, "left_anti").unionByName(done.select(*reached.columns)).checkpoint(eager=True)
        arrivals = (done.select("grid_id", "source", F.explode(F.arrays_zip("to_area", "to_node", "to_cost", "to_hops", "to_prev", "to_prev_area")).alias("t"))
                    .select("grid_id", "source", F.col("t.to_area").alias("area"),
                            F.struct(*[F.col(f"t.to_{c}").alias(c) for c in ("node", "cost", "hops", "prev", "prev_area")]).alias("a")))
    nodes = reached.select(*_KEY, F.explode(F.arrays_zip("node", "cost", "prev", "prev_area")).alias("n")).select(*_KEY, "n.*")
    ends = nodes if targets is None else nodes.join(targets.select("grid_id", "node"), ["grid_id", "node"], "left_semi")
    crossed = nodes.where((F.col("prev_area") >= 0) & (F.col("prev_area") != F.col("area")))
    wanted = (ends.select(*_KEY, "node").union(crossed.select("grid_id", "source", "prev_area", "prev"))
              .groupBy(*_KEY).agg(F.collect_set("node").alias("wanted")))
    parts = (wanted.join(reached.select(*_KEY, "node", "prev", "prev_area"), _KEY)
             .mapInPandas(_walk_back, f"grid_id {kinds['grid_id']}, source {kinds['source']}, at bigint, part array<bigint>, prev bigint")
             .checkpoint(eager=True))
    routes = ends.select("grid_id", "source", "node", "cost", F.array().cast("array<bigint>").alias("path"), F.col("node").alias("at"))
    whole = None
    while True:
        routes = (routes.join(parts, ["grid_id", "source", "at"])
                  .select("grid_id", "source", "node", "cost", F.concat("part", "path").alias("path"), F.col("prev").alias("at"))
                  .checkpoint(eager=True))
        arrived = routes.where(F.col("at") < 0).drop("at")
        whole = arrived if whole is None else whole.unionByName(arrived)
        routes = routes.where(F.col("at") >= 0)
        if routes.isEmpty():
            return whole
