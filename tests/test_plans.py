"""Physical plan checks: vectorised fit, pushed filters, pruned scans."""

from __future__ import annotations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_plan_has_one_vectorised_fit(spark, sf001):
    from wellscope.plans.common import scored
    plan = _plan(scored(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan


def test_monthly_scan_reads_only_needed_columns(spark, sf001):
    from wellscope.plans.common import models
    plan = _plan(models(spark, sf001))
    scan = [line for line in plan.splitlines() if "production_history" in line and "ReadSchema" in line]
    assert scan, plan
    schema = scan[0].split("ReadSchema")[1]
    assert "<id:" not in schema and ",id:" not in schema
    assert "well_id:" in schema and "oil_bbl:" in schema
