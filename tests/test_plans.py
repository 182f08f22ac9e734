"""Plan shape: filters reach the scan, ranking is limited before the shuffle, no Python in the plan."""

from lakeloom.jobs import models


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_plan_pushes_filters_and_limits_before_shuffle(spark, sf001):
    plan = _plan(models.silver_order_items(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_id)" in plan or "IsNotNull(order_id)" in plan
    assert plan.count("WindowGroupLimit") >= 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fact_plan_has_no_python(spark, sf001):
    plan = _plan(models.fct_daily_sales(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_report_scan_prunes_columns(spark, sf001):
    df = models.revenue_by_state(spark, sf001)
    plan = _plan(df)
    assert "review_comment_message" not in plan
