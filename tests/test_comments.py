import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparklens.operators import text as X


def test_clean_text_laws(spark):
    # made-up comment texts with accents, markup and stop words
    rows = [("Héllo, WORLD!! it's the BEST &amp; <b>most</b> fun",), ("   ",), ("naïve café 123 ok",)]
    df = spark.createDataFrame(rows, "t string")
    out = [r[0] for r in df.select(X.clean_text(F.col("t"))).collect()]
    assert out[0] == "h llo world best amp b b fun"
    assert out[1] == ""
    assert out[2] == "na ve caf ok"
    again = spark.createDataFrame([(o,) for o in out], "t string").select(X.clean_text(F.col("t"))).collect()
    assert [r[0] for r in again] == out


def test_sentiment_direction(spark):
    # made-up review sentences
    rows = [(0, "This is great, I love it!"), (1, "This is not good at all"), (2, "terrible and awful"),
            (3, "It is a table"), (4, "GREAT but the ending was bad"), (5, None)]
    got = X.sentiment_scores(spark.createDataFrame(rows, "i int, t string"), "i", "t").collect()
    s = [r["sentiment"] for r in sorted(got, key=lambda r: r["i"])]
    assert s[5] == 0.0
    assert s[0] > 0.5 and s[1] < 0 and s[2] < -0.5 and s[3] == 0.0
    assert all(-1 <= v <= 1 for v in s)


def test_store_merges_each_source_once(spark, tmp_path):
    from sparklens.sources.store import KeyedStore

    store = KeyedStore(spark, str(tmp_path / "store"), ["k"])
    assert store.read() is None and store.sources() == set()
    a = spark.createDataFrame([(i, "a", 1) for i in range(40)], "k int, v string, o int")
    b = spark.createDataFrame([(1, "c", 2), (1, "old", 0), (99, "d", 2)], "k int, v string, o int")
    store.merge(a, F.col("o"), "first")
    before = store._entry(1)["folders"]
    assert store.merge(b, F.col("o"), "second") == store.merge(a.withColumn("v", F.lit("x")), F.lit(9), "second") == 2
    got = {r.k: r.v for r in store.read().collect()}
    assert got == {i: "a" for i in range(40)} | {1: "c", 99: "d"}
    after = store._entry(2)["folders"]
    assert sum(before.get(p) != f for p, f in after.items()) <= 2  # other parts stay as they are
    wider = spark.createDataFrame([(2, "e", 3, "new")], "k int, v string, o int, w string")
    store.merge(wider, F.col("o"))
    assert {(r.k, r.w) for r in store.read().where("k in (1, 2)").collect()} == {(1, None), (2, "new")}
    assert KeyedStore(spark, str(tmp_path / "store"), ["k"]).sources() == {"first", "second"}


def test_mean_pool_and_json_round_trip(spark):
    df = spark.createDataFrame([([[1.0, 2.0], [3.0, 4.0], [100.0, 100.0]], [1, 1, 0]), ([[5.0, 5.0]], [0])],
                               "v array<array<double>>, m array<int>")
    pooled = [r[0] for r in df.select(X.mean_pool(F.col("v"), F.col("m"), 2)).collect()]
    assert pooled[0] == [2.0, 3.0] and pooled[1] == [0.0, 0.0]
    back = df.select(X.vector_from_json(X.vector_to_json(X.l2_normalize(X.mean_pool(F.col("v"), F.col("m"), 2))))).collect()
    assert back[0][0] == pytest.approx([2 / 13 ** 0.5, 3 / 13 ** 0.5])


def test_encoder_sees_the_whole_text(spark):
    def encode(texts):
        assert max(map(len, texts)) <= 10
        return np.array([[t.count("a") / max(1, len(t)), 1.0] for t in texts])

    made = ["aaaa bbbb bbbb aaaa", "b" * 25 + "a" * 5, "a b", "", None]
    out = X.embed_with_encoder(spark.createDataFrame(list(enumerate(made)), "id long, text string"), "text", encode, batch_size=2, max_chars=10)
    want = [[(t or "").count("a") / max(1, len(t or "")), 1.0] for t in made]
    np.testing.assert_allclose([r.embedding for r in out.orderBy("id").collect()], want, rtol=1e-6)
