"""Churn-risk jobs over the payments ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import risk as r
from ledgerlens.sources.tables import read_table


def _payments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payments")


def risky_client_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every active ledger row scoring 40 or more, with its reasons."""
    return r.risky_client_rows(_payments(spark, root))


def top_risky_clients(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-risk active rows of each tenant, ties in file order."""
    rows = r.risky_client_rows(_payments(spark, root))
    top = r.top_by_group(rows, [F.desc("risk_score"), F.asc("row_id")], 10)
    return top.select("tenant_id", "rank", "row_id", "user_id", "risk_score", "reasons", "revenue",
                      "last_activity_date")


def churn_scores(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based churn probability of every customer who ever paid."""
    return r.churn_scores(_payments(spark, root))


def top_churn_risks(spark: SparkSession, root: str) -> DataFrame:
    """The five customers of each tenant most likely to churn, ties by user id."""
    scores = r.churn_scores(_payments(spark, root))
    top = r.top_by_group(scores, [F.desc("churn_probability"), F.asc("user_id")], 5)
    return top.select("tenant_id", "rank", "user_id", "churn_probability", "risk_factors",
                      "days_inactive", "last_revenue")


def churn_risk_bands(spark: SparkSession, root: str) -> DataFrame:
    """Customers and current MRR per tenant in the high, medium and low risk bands."""
    return r.churn_risk_bands(_payments(spark, root))


def churn_score_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant, past month and risk band: customers scored at the month's end, and how many churned in the next month."""
    return r.monthly_churn_backtest(_payments(spark, root))
