"""Hex mazes: weighted graphs, nearest treasures and cheapest routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.operators import graph as G
from sparklens.sources.tables import load


def hex_grid_edges(spark: SparkSession, root: str) -> DataFrame:
    """Directed edges of every maze, weighted by the cost of the entered cell."""
    return G.hex_edges(load(spark, root, "hex_cells"))


def hex_nearest_treasure(spark: SparkSession, root: str) -> DataFrame:
    """The nearest treasure of every open cell by hex distance, ignoring walls."""
    cells = G.cube_coords(G.dense_cells(load(spark, root, "hex_cells"))).where(F.col("kind") != G.BLOCKED).cache()
    targets = cells.where(F.col("kind") == "treasure")
    return G.nearest_target(cells, targets)


def hex_shortest_paths(spark: SparkSession, root: str) -> DataFrame:
    """Cheapest route from each entry to every reachable treasure, with its cells."""
    cells = G.dense_cells(load(spark, root, "hex_cells"))
    edges = G.hex_edges(load(spark, root, "hex_cells"), areas=True)
    area = G.area_of(F.col("row"), F.col("col"), F.col("C"))
    sources = cells.where(F.col("kind") == "entry").select("grid_id", F.col("node").alias("source"), area.alias("area"))
    treasures = cells.where(F.col("kind") == "treasure").select("grid_id", "node")
    return (G.shortest_paths(edges, sources, treasures).where(F.col("cost") > 0)
            .select("grid_id", "source", F.col("node").alias("target"), "cost", "path"))


def hex_route_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per maze: treasures that can be reached, and the costs of the cheapest and the dearest route to one.

    With several entries, the nearest counts. A maze without a route has 0
    treasures and no costs.
    """
    routes = hex_shortest_paths(spark, root).groupBy("grid_id", "target").agg(F.min("cost").alias("cost"))
    per_maze = routes.groupBy("grid_id").agg(F.count("cost").alias("reachable_treasures"), F.min("cost").alias("cheapest_cost"),
                                             F.max("cost").alias("dearest_cost"))
    mazes = load(spark, root, "hex_cells").select("grid_id").distinct()
    return mazes.join(per_maze, "grid_id", "left").na.fill(0, ["reachable_treasures"])


_DENSE_CTE = """
known AS (SELECT DISTINCT ON (grid_id, row, col) grid_id, row, col, kind FROM hex_cells),
size AS (SELECT grid_id, max(row) + 1 AS R, max(col) + 1 AS C FROM known GROUP BY grid_id),
allc AS (SELECT grid_id, R, C, unnest(range(0, R)) AS row FROM size),
allc2 AS (SELECT grid_id, R, C, row, unnest(range(0, C)) AS col FROM allc),
dense AS (SELECT a.grid_id, a.R, a.C, a.row, a.col, coalesce(k.kind, 'empty') AS kind,
            CAST(a.row * a.C + a.col AS BIGINT) AS node
          FROM allc2 a LEFT JOIN known k ON a.grid_id = k.grid_id AND a.row = k.row AND a.col = k.col)
"""

HEX_GRID_EDGES_SQL = f"""
WITH {_DENSE_CTE},
open AS (SELECT * FROM dense WHERE kind <> 'obstacle'),
offs AS (SELECT * FROM (VALUES (-1, 0, NULL), (1, 0, NULL), (0, -1, NULL), (0, 1, NULL),
                               (-1, -1, 0), (-1, 1, 0), (1, -1, 1), (1, 1, 1)) t(dr, dc, par))
SELECT s.grid_id, s.node AS src, d.node AS dst,
  CASE d.kind WHEN 'empty' THEN 1.0 WHEN 'entry' THEN 1.0 WHEN 'treasure' THEN 1.0 WHEN 'reward1' THEN 0.5
    WHEN 'reward2' THEN 0.5 WHEN 'trap1' THEN 4.0 WHEN 'trap2' THEN 4.0 WHEN 'trap3' THEN 4.0 WHEN 'trap4' THEN 4.0
    ELSE 1.0 END AS weight
FROM open s JOIN offs o ON o.par IS NULL OR o.par = s.col % 2
JOIN open d ON d.grid_id = s.grid_id AND d.row = s.row + o.dr AND d.col = s.col + o.dc
"""

HEX_NEAREST_TREASURE_SQL = f"""
WITH {_DENSE_CTE},
open AS (SELECT grid_id, node, kind, col AS x, row - (col + col % 2) // 2 AS z FROM dense WHERE kind <> 'obstacle'),
t AS (SELECT * FROM open WHERE kind = 'treasure'),
p AS (SELECT o.grid_id, o.node AS cell, t.node AS nearest,
        CAST((abs(o.x - t.x) + abs(o.z - t.z) + abs(o.x - t.x + o.z - t.z)) / 2 AS DOUBLE) AS distance
      FROM open o JOIN t ON o.grid_id = t.grid_id)
SELECT grid_id, cell, nearest, distance FROM p
QUALIFY row_number() OVER (PARTITION BY grid_id, cell ORDER BY distance, nearest) = 1
"""
