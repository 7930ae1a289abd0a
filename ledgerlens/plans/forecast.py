"""Quantile and forecast jobs over the payments ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import forecast
from ledgerlens.sources.tables import read_table


def approx_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile payment per tenant and month."""
    return forecast.approx_revenue_quantiles(read_table(spark, root, "payments"))


def mrr_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Three-month MRR forecast per tenant with prediction intervals."""
    return forecast.mrr_forecast(read_table(spark, root, "payments"))
