"""Stages of the corpus pipeline on small invented documents."""

import corpus_pipeline as P

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a", None if t is None else len(t)) for i, t in texts], DOCS)


def test_documents_stay_without_labels(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = _docs(spark, [(1, "some words"), (2, None), (3, "")])
    assert sorted(r.doc_id for r in P.drop_toxic(spark, docs, str(tmp_path)).collect()) == [1, 2, 3]


def test_blank_lines_and_clashing_columns_stay(spark):
    docs = _docs(spark, [(i, f"Menu\r\n\r\nstory {i}\n\t\nend {i}") for i in range(20)]).selectExpr("*", "1 as lines", "2 as _host", "3 as host")
    out = {r.doc_id: r for r in P.drop_boilerplate_lines(spark, docs, "").collect()}
    assert {i: r.text for i, r in out.items()} == {i: f"\r\nstory {i}\n\t\nend {i}" for i in range(20)}
    assert out[3].n_chars == len(out[3].text) and (out[3].lines, out[3]["_host"], out[3].host) == (1, 2, 3)


def test_lines_of_a_small_host_stay(spark):
    out = P.drop_boilerplate_lines(spark, _docs(spark, [(1, "one\nsame"), (2, "two\nsame"), (3, "three")]), "").collect()
    assert {r.doc_id: r.text for r in out} == {1: "one", 2: "two", 3: "three"}


def test_one_near_copy_stays(spark):
    text = " ".join(f"word{i}" for i in range(200))
    docs = _docs(spark, [(5, text), (3, text.replace("word7 ", "other ")), (9, text.upper()), (4, "own words here"), (6, None), (7, "")])
    assert sorted(r.doc_id for r in P.keep_one_of_each_group(spark, docs, "").collect()) == [3, 4, 6, 7]
