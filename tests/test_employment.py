import math

import pytest

from sparklens.plans import employment as E
from tests.oracle import assert_matches

ORACLES = [
    (E.job_postings_clean, E.JOB_POSTINGS_CLEAN_SQL),
    (E.job_productivity_alignment, E.JOB_PRODUCTIVITY_ALIGNMENT_SQL),
    (E.employment_clean_table, E.EMPLOYMENT_CLEAN_TABLE_SQL),
    (E.employment_clean_summary, E.EMPLOYMENT_CLEAN_SUMMARY_SQL),
    (E.employment_cleaning_audit, E.EMPLOYMENT_CLEANING_AUDIT_SQL),
    (E.job_table_profile, E.JOB_TABLE_PROFILE_SQL),
    (E.employment_class_means, E.EMPLOYMENT_CLASS_MEANS_SQL),
    (E.wellbeing_status_frequency, E.WELLBEING_STATUS_FREQUENCY_SQL),
    (E.job_frequency_tables, E.JOB_FREQUENCY_TABLES_SQL),
    (E.employment_type_frequency, E.EMPLOYMENT_TYPE_FREQUENCY_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_sql(spark, root, job, sql):
    assert_matches(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", ORACLES[:5], ids=[j.__name__ for j, _ in ORACLES[:5]])
def test_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_matches(job(spark, odd_root), sql, odd_root)


def test_align_by_position_scopes(spark):
    from pyspark.sql import functions as F

    from sparklens.operators.relational import align_by_position

    # made-up rows: two keys of different sizes on each side
    a = spark.createDataFrame([("x", 1), ("x", 2), ("y", 3)], "k string, a int")
    b = spark.createDataFrame([("x", 10), ("y", 20), ("y", 30)], "k string, b int")
    g = {(r.k, r.Row_Index): r.b for r in align_by_position(a, b, "k", [F.col("a")], [F.col("b")], "global").collect()}
    assert g == {("x", 1): 10, ("x", 2): None, ("y", 3): 30}
    p = {(r.k, r.Row_Index): r.b for r in align_by_position(a, b, "k", [F.col("a")], [F.col("b")], "group").collect()}
    assert p == {("x", 1): 10, ("x", 2): None, ("y", 1): 20}
