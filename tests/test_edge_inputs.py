"""Degenerate and untidy inputs; all rows are made up for the tests."""
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from sparklens.operators.baskets import encode_baskets
from sparklens.operators.timeseries import acf
from sparklens.sources.delimited import read_typed


def test_items_lose_all_white_space_around(spark):
    rows = spark.createDataFrame([(1, ["milk\t", "\nmilk", " Egg "])], "id int, items array<string>")
    assert encode_baskets(rows, "id", "items").first()["items"] == ["egg", "milk"]


def test_constant_series_has_no_autocorrelation(spark):
    rows = spark.createDataFrame([("a", i, 1 / 7) for i in range(30)], "k string, t int, v double")
    assert acf(rows, ["k"], "t", "v", 3).where("acf is not null").count() == 0


def test_parse_errors_show_without_the_damaged_column(spark, tmp_path):
    (tmp_path / "jobs.csv").write_text("name,size\na,1\nb,many\n")
    schema = StructType([StructField("name", StringType()), StructField("size", IntegerType())])
    found = read_typed(spark, str(tmp_path / "jobs.csv"), schema).select("name", "parse_error").collect()
    assert {tuple(r) for r in found} == {("a", False), ("b", True)}
