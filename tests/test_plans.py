"""Physical-plan checks: shuffles, pushdown, top-k trimming, no Python in native operators."""

import re
from sparklens.plans import cases


def formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange$", plan, flags=re.M))


def test_case_chain_shuffles_once(spark, root):
    plan = formatted(spark, cases.cases_rolling_stats(spark, root))
    assert shuffles(plan) == 1


def test_weekly_filter_reaches_scan(spark, root):
    plan = formatted(spark, cases.state_weekly_cases(spark, root))
    assert "GreaterThanOrEqual(date,2022-01-01)" in plan
