import itertools
import math

import pytest
from pyspark.sql import functions as F

from sparklens.operators import graph as G
from sparklens.operators import baskets as B
from sparklens.operators import graph as G
from sparklens.plans import baskets as PB
from sparklens.plans import hexmaze as HX
from tests.oracle import assert_matches


def test_encode_matches_sql(spark, root, odd_root):
    assert_matches(PB.basket_encode(spark, root), PB.BASKET_ENCODE_SQL, root)
    assert_matches(PB.basket_encode(spark, odd_root), PB.BASKET_ENCODE_SQL, odd_root)


def brute_itemsets(baskets, min_support):
    n = len(baskets)
    need = math.ceil(min_support * n - 1e-12)
    items = sorted({i for b in baskets for i in b})
    out = {}
    level = [(i,) for i in items]
    while level:
        nxt = []
        for s in level:
            c = sum(1 for b in baskets if set(s) <= b)
            if c >= need:
                out[s] = c
                nxt += [s + (i,) for i in items if i > s[-1]]
        level = nxt
    return out


def test_itemsets_and_rules_match_brute_force(spark):
    # made-up baskets with case, spaces, repeats, nulls and empties
    raw = [["Milk", "bread ", "milk"], ["bread", "butter"], ["milk", "bread", "butter"], [], None,
           ["BUTTER", None], ["milk", "bread"], ["eggs", "milk"], ["bread", "eggs", "milk", ""], ["bread"]]
    df = spark.createDataFrame(list(enumerate(raw)), "basket_id bigint, items array<string>")
    enc = B.encode_baskets(df, "basket_id", "items")
    clean = [set(r["items"]) for r in enc.collect()]
    sets = B.frequent_itemsets(enc, 0.3)
    got = {tuple(r["items"]): r["count"] for r in sets.collect()}
    assert got == brute_itemsets(clean, 0.3)
    rules = B.association_rules(sets, len(raw), 0.65).collect()
    want = set()
    for s, c in brute_itemsets(clean, 0.3).items():
        if len(s) < 2:
            continue
        for k in range(1, len(s)):
            for a in itertools.combinations(s, k):
                ca = brute_itemsets(clean, 0.3)[a]
                if c * 100 >= 65 * ca:
                    want.add((a, tuple(x for x in s if x not in a)))
    assert {(tuple(r["antecedent"]), tuple(r["consequent"])) for r in rules} == want


def test_itemset_downward_closure(spark, root):
    sets = {tuple(r["items"]): r["count"] for r in PB.basket_frequent_itemsets(spark, root).collect()}
    for s, c in sets.items():
        for k in range(1, len(s)):
            for sub in itertools.combinations(s, k):
                assert sets[sub] >= c


def test_hex_edges_match_sql(spark, root, odd_root):
    assert_matches(HX.hex_grid_edges(spark, root), HX.HEX_GRID_EDGES_SQL, root)
    assert_matches(HX.hex_grid_edges(spark, odd_root), HX.HEX_GRID_EDGES_SQL, odd_root)


def test_hex_nearest_matches_sql(spark, root):
    assert_matches(HX.hex_nearest_treasure(spark, root), HX.HEX_NEAREST_TREASURE_SQL, root)


def test_shortest_paths_laws(spark, root):
    import heapq
    paths = HX.hex_shortest_paths(spark, root).toPandas()
    edges = HX.hex_grid_edges(spark, root).toPandas()
    w = {(r.grid_id, r.src, r.dst): r.weight for r in edges.itertuples()}
    adj = {}
    for (g, s, d), wt in w.items():
        adj.setdefault((g, s), []).append((d, wt))
    assert len(paths) > 0
    for r in paths.itertuples():
        p = list(r.path)
        assert p[0] == r.source and p[-1] == r.target and r.cost > 0
        assert sum(w[(r.grid_id, a, b)] for a, b in zip(p, p[1:])) == pytest.approx(r.cost)
    # costs equal Dijkstra's
    for (g, s), grp in paths.groupby(["grid_id", "source"]):
        dist = {s: 0.0}
        pq = [(0.0, s)]
        while pq:
            c, u = heapq.heappop(pq)
            if c > dist.get(u, math.inf):
                continue
            for v, wt in adj.get((g, u), []):
                if c + wt < dist.get(v, math.inf):
                    dist[v] = c + wt
                    heapq.heappush(pq, (c + wt, v))
        for r in grp.itertuples():
            assert r.cost == pytest.approx(dist[r.target])


def test_route_summary_of_small_mazes(spark, tmp_path):
    # made-up mazes of one column: two treasures, a walled one, none at all
    mazes = {1: ["treasure", "entry", "trap1", "treasure"], 2: ["entry", "obstacle", "treasure"], 3: ["entry", "empty"],
             4: ["entry", "empty", "empty", "treasure", "entry"]}
    cells = [(g, row, 0, kind) for g, kinds in mazes.items() for row, kind in enumerate(kinds)]
    spark.createDataFrame(cells, "grid_id long, row int, col int, kind string").write.parquet(str(tmp_path / "hex_cells.parquet"))
    found = {r.grid_id: tuple(r)[1:] for r in HX.hex_route_summary(spark, str(tmp_path)).collect()}
    assert found == {1: (2, 1.0, 5.0), 2: (0, None, None), 3: (0, None, None), 4: (1, 1.0, 1.0)}


def test_hex_edges_do_not_trust_file_sizes(spark, root):
    # a compressed maze is far smaller than its cells, so its size must not choose a broadcast
    plan = HX.hex_grid_edges(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Broadcast" not in plan


def test_long_route_takes_few_rounds(spark, tmp_path):
    # a made-up corridor of 300 cells, which crosses several areas
    cells = [(1, row, 0, "entry" if row == 0 else "treasure" if row == 299 else "empty") for row in range(300)]
    spark.createDataFrame(cells, "grid_id long, row int, col int, kind string").write.parquet(str(tmp_path / "hex_cells.parquet"))
    spark.sparkContext.setJobGroup("corridor", "corridor")
    found = HX.hex_shortest_paths(spark, str(tmp_path)).collect()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("corridor"))
    spark.sparkContext.setJobGroup("", "")
    assert [(r.cost, r.path) for r in found] == [(299.0, list(range(300)))]
    assert jobs < 300


def test_paths_of_a_plain_graph(spark):
    # made-up nodes far apart, so that they lie in several areas; two routes of equal cost
    edges = [(1, 0, 5000, 1.0), (1, 5000, 3, 1.0), (1, 0, 9000, 1.0), (1, 9000, 3, 1.0), (1, 0, 3, 4.0), (1, 3, 0, 1.0), (1, 7, 8, 1.0)]
    found = G.shortest_paths(spark.createDataFrame(edges, "grid_id long, src long, dst long, weight double"),
                             spark.createDataFrame([(1, 0)], "grid_id long, source long"))
    assert {r.node: (r.cost, r.path) for r in found.collect()} == {
        0: (0.0, [0]), 5000: (1.0, [0, 5000]), 9000: (1.0, [0, 9000]), 3: (2.0, [0, 5000, 3])}


def test_route_summary_takes_few_rounds(spark, tmp_path):
    # a made-up corridor with a treasure at every 100th of its 301 cells
    cells = [(1, 0, col, "entry" if col == 0 else "empty" if col % 100 else "treasure") for col in range(301)]
    spark.createDataFrame(cells, "grid_id long, row int, col int, kind string").write.parquet(str(tmp_path / "hex_cells.parquet"))
    spark.sparkContext.setJobGroup("summary", "summary")
    found = HX.hex_route_summary(spark, str(tmp_path)).collect()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("summary"))
    spark.sparkContext.setJobGroup("", "")
    assert [tuple(r) for r in found] == [(1, 3, 100.0, 300.0)]
    assert jobs < 300


def test_a_maze_of_usual_size_is_searched_at_once(spark, tmp_path):
    # made-up corridors of 20 and of 120 cells
    jobs = []
    for length in (20, 120):
        cells = [(1, row, 0, "entry" if row == 0 else "empty" if row < length - 1 else "treasure") for row in range(length)]
        root = str(tmp_path / str(length))
        spark.createDataFrame(cells, "grid_id long, row int, col int, kind string").write.parquet(f"{root}/hex_cells.parquet")
        spark.sparkContext.setJobGroup(root, root)
        assert [r.cost for r in HX.hex_shortest_paths(spark, root).collect()] == [length - 1.0]
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(root)))
        spark.sparkContext.setJobGroup("", "")
    assert abs(jobs[0] - jobs[1]) < 5  # another round takes more
