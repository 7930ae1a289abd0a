"""Physical-plan properties that keep the jobs fast at scale."""

import os
import re

import pytest

from ledgerlens.plans import  engagement, marketing, metrics, quality, risk

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "FlatMapCoGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    metrics.registry_metric_values, metrics.period_deltas,
    risk.churn_scores, risk.risky_client_rows, engagement.user_sessions, engagement.daily_active_users,
    marketing.lead_funnel, marketing.marketing_efficiency, quality.ledger_quality_report,
    
])
def test_no_python_in_the_plan(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = metrics.revenue_metrics(spark, os.path.join(data_dir, "sf0.001"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", _plan(df))
    read = {name for s in schemas for name in re.findall(r"(\w+):", s)}
    assert schemas and read <= {"tenant_id", "user_id", "date", "revenue", "status"}, read


@pytest.mark.parametrize("job", [risk.top_churn_risks, risk.top_risky_clients])
def test_top_k_limits_before_the_shuffle(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_metric_rollup_needs_no_expand(spark, data_dir):
    plan = _plan(metrics.user_status_counts(spark, os.path.join(data_dir, "sf0.001")))
    assert "Expand" not in plan


def test_funnel_shuffles_leads_once_and_starts_no_job(spark, data_dir):
    before = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()
    df = marketing.lead_funnel(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs() <= before + 1  # reading the table's schema
    assert plan.count("Join") == 0 and plan.count("Exchange hashpartitioning(tenant_id") == 2
