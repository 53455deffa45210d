import tempfile

import pytest
from pyspark.sql import functions as F
from sparklens.sources.store import KeyedStore
from tests.oracle import rows


def same(a, b):
    return rows(a.toPandas(), 8) == rows(b.toPandas(), 8)


def test_first_merge_keeps_no_second_copy(spark, tmp_path, monkeypatch):
    df = spark.createDataFrame([(i, "a") for i in range(5)], "k int, v string")
    monkeypatch.setattr(type(df), "persist", lambda *_: pytest.fail("the rows were kept"))
    store = KeyedStore(spark, str(tmp_path), ["k"])
    store.merge(df, F.lit(1))
    assert store.read().count() == 5
