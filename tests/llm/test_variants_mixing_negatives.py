"""Spelling variants, source mixing and hard negatives against brute force, on small invented rows."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparklens.llm import hard_negatives as negatives
from sparklens.llm import source_mixing, spelling_variants
from sparklens.llm.hard_negatives import MultiIndex, fit_codebook, hard_negatives
from sparklens.llm.source_mixing import mix_sources, source_targets
from sparklens.llm.spelling_variants import letter_runs, spelling_forms


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _forms(counts: dict[str, int], times: int) -> set[tuple]:
    out, form = set(), {}
    near = {w: [x for x in counts if _near(w, x)] for w in counts}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return out


@pytest.fixture(scope="module")
def counts():
    """Made-up words of few letters, so that many are near, with repeated letters and counts that form chains."""
    pick = random.Random(3)
    words = {"".join(pick.choices("abé", k=pick.choice((1, 2, 3, 7, 8, 9)))) for _ in range(700)} | {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "ab"}
    return {w: pick.choice((1, 1, 2, 3, 10, 30, 300, 5000)) for w in sorted(words)}


@pytest.mark.parametrize("together", [8192, 7])
def test_spelling_forms(spark, counts, monkeypatch, together):
    monkeypatch.setattr(spelling_variants, "TOGETHER", together)
    words = spark.createDataFrame([*counts.items(), (None, 4), ("", 9)], "word string, n long").repartition(3)
    found = [tuple(r) for r in spelling_forms(words).collect()]
    assert len(found) == len(counts)
    assert set(found) == _forms(counts, 10)


def test_spelling_forms_of_nothing(spark):
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).collect() == []


def test_letter_runs(spark):
    rows = spark.createDataFrame([("Überraschung! x\nSTRASSENBAHN-abcdefg1hijklmn",), ("",), (None,)], "text string")
    assert [r[0] for r in rows.select(letter_runs()).collect()] == [["Überraschung", "strassenbahn", "abcdefg", "hijklmn"], [], None]


def _targets(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    """Share by weight; sources above their limit stop there and the rest is shared again."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    fixed: dict = {}
    while True:
        rest = sum(sizes.values()) - sum(fixed.values())
        free = [s for s in sizes if s not in fixed]
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        above = [s for s in free if share[s] > most * sizes[s]]
        if not above:
            return fixed | share
        fixed |= {s: most * sizes[s] for s in above}


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 5, "é": 7, None: 1000, "c": 0}, {"a": 10}, {"b": 1, "a": 1, "c": 900, "d": 40}, {"a": 0, None: 0}])
def test_source_targets(spark, sizes):
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r["source"]: r["target"] for r in found} == pytest.approx(_targets(sizes))


@pytest.fixture(scope="module")
def mixed_docs(spark):
    """Made-up documents: a large source, small ones, one without a name, repeated rows and texts without words."""
    pick = random.Random(8)
    rows = [(i, " ".join(["word"] * pick.choice((1, 5, 30, 200, 2000))), pick.choice(("a", "a", "a", "a", "b", None)), 1) for i in range(900)]
    return spark.createDataFrame([*rows, (1000, "tiny source", "z", 1), (1001, None, "b", 1), (1002, " \n", "q", 1), rows[0], rows[0], (None, "no id", "b", 1)], "doc_id long, text string, source string, size int").repartition(4)


@pytest.mark.parametrize("together", [4096, 20])
def test_mix_meets_targets(mixed_docs, monkeypatch, together):
    monkeypatch.setattr(source_mixing, "TOGETHER", together)
    mix = mix_sources(mixed_docs)
    found = mix.collect()
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(mixed_docs.repartition(7)).collect()))
    assert len(found) == mixed_docs.count()
    sizes, taken = Counter(), Counter()
    source = {r["doc_id"]: r["source"] for r in mixed_docs.collect()}
    for r in found:
        assert r["taken"] <= 3 * r["size"] and (r["taken"] == 0 if not r["size"] else r["taken"] % r["size"] == 0)
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
    targets = _targets(dict(sizes))
    times = {s: min(r["taken"] // r["size"] for r in found if r["size"] and source[r["doc_id"]] == s) for s, n in sizes.items() if n}
    for r in found:
        name = source[r["doc_id"]]
        left_out = [x["size"] for x in found if x["size"] and source[x["doc_id"]] == name and x["taken"] // x["size"] == times[name]]
        assert r["source_size"] == sizes[name]
        assert r["target"] == pytest.approx(targets[name])
        assert targets[name] - max(6, min(left_out, default=0)) <= taken[name] <= targets[name] + 1


def test_mix_prefers_quality(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), F.when(F.col("id") < 3000, "a").otherwise("b").alias("source"), (F.col("id") % 2).alias("good"))
    found = mix_sources(docs, quality=F.col("good") * 3 + 1).where("doc_id < 3000 and taken > 0")
    share = found.agg(F.avg(F.col("doc_id") % 2)).first()[0]
    assert found.count() == 1333
    assert 0.62 < share < 0.76  # 0.69 by simulation of weighted draws without replacement


def test_mix_of_nothing(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def _vectors() -> list[tuple]:
    """Made-up vectors in loose groups, with copies, ties and rows that take no part."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[rng.integers(6)] + rng.normal(size=8) * 0.4).round(1).tolist(), int(rng.integers(3))) for i in range(400)]
    rows += [(400 + i, rows[0][1], rows[0][2] if i % 2 else 7) for i in range(40)]
    odd = [(500, None, 1), (510, [float("nan")] * 8, 1), (520, [None] * 8, 1), (530, [1.0] * 8, None), (540, [1.0] * 3, 1), (550, [], 1), (None, [1.0] * 8, 1), (560, [float("inf")] * 8, 2), (570, [0.0] * 8, 1)]
    return [*rows, *odd, rows[10]]


def _hard(rows, every, k=5):
    rows = {(i, y, tuple(int(np.floor(256 * float(np.float32(c)))) for c in v)) for i, v, y in rows if i is not None and y is not None and v and len(v) == 8 and all(c is not None and np.isfinite(c) for c in v)}
    out = set()
    for a, label, q in rows:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(q, v, strict=True)), i, y) for i, y, v in rows)
        for s, p, _ in [r for r in scored if r[2] == label and r[1] != a][:k]:
            close = [r for r in scored if r[2] != label and 80 * -s <= 100 * -r[0] <= 100 * -s][:k]
            out |= {(a, p, n + 1, i, -s, -t) for n, (t, i, _) in enumerate(close)}
    return out


@pytest.mark.parametrize(("piece", "anchors"), [(1 << 16, 8192), (50, 7)])
def test_hard_negatives(spark, monkeypatch, piece, anchors):
    monkeypatch.setattr(negatives, "PIECE", piece)
    monkeypatch.setattr(negatives, "ANCHORS", anchors)
    rows = _vectors()
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, score string").repartition(3)
    found = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _hard(rows, 10)


def test_hard_negatives_of_nothing(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(table, F.lit(True)).collect() == []


def test_cells_come_by_falling_bounds_that_hold():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(500, 6))
    index = MultiIndex(rows, (fit_codebook(rows[:, :3], 5), fit_codebook(rows[:, 3:], 5)))
    query, seen, last = rng.normal(size=6), 0, np.inf
    for bound, start, end in index.visit(query):
        assert bound <= last + 1e-9
        assert (rows[index.order[start:end]] @ query).max() <= bound + 1e-9
        last, seen = bound, seen + end - start
    assert seen == 500
