"""Funnel, marketing, support and customer-profile jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import customers, marketing, support
from ledgerlens.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def lead_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Leads reaching each sales stage in order, and the pass rate between stages."""
    return marketing.lead_funnel(_t(spark, root, "lead_stages"))


def lead_velocity(spark: SparkSession, root: str) -> DataFrame:
    """New leads per tenant and month and their month-over-month growth."""
    return marketing.lead_velocity(_t(spark, root, "lead_stages"))


def marketing_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Spend per new lead, won lead and new payer, ROI and CAC payback per month."""
    return marketing.marketing_efficiency(_t(spark, root, "ad_spend"), _t(spark, root, "lead_stages"),
                                          _t(spark, root, "payments"))


def channel_acquisition_cost(spark: SparkSession, root: str) -> DataFrame:
    """Ad spend, new payers and spend per new payer by channel and month."""
    return marketing.channel_acquisition_cost(_t(spark, root, "ad_spend"), _t(spark, root, "payments"))


def survey_scores(spark: SparkSession, root: str) -> DataFrame:
    """Measured NPS and CSAT per tenant."""
    return support.survey_scores(_t(spark, root, "survey_answers"))


def support_response_times(spark: SparkSession, root: str) -> DataFrame:
    """Average hours to first response and to resolution per tenant."""
    return support.support_response_times(_t(spark, root, "support_tickets"))


def support_backlog_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Tickets opened, resolved and still open per tenant and week."""
    return support.support_backlog_weekly(_t(spark, root, "support_tickets"))


def nps_by_plan(spark: SparkSession, root: str) -> DataFrame:
    """NPS per tenant and each customer's latest plan."""
    return support.nps_by_plan(_t(spark, root, "survey_answers"), _t(spark, root, "payments"))


def customer_health_profile(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per customer across payments, tickets, surveys and usage."""
    return customers.customer_health_profile(
        _t(spark, root, "payments"), _t(spark, root, "support_tickets"),
        _t(spark, root, "survey_answers"), _t(spark, root, "app_events"))


def trial_to_paid(spark: SparkSession, root: str) -> DataFrame:
    """Measured trial conversion and mean days from trial to first payment."""
    return customers.trial_to_paid(_t(spark, root, "payments"))


def dunning_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Share of failed payments recovered by a success within thirty days."""
    return customers.dunning_recovery(_t(spark, root, "payments"))


def won_lead_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue from the customers of won leads against ad spend, by channel."""
    return marketing.won_lead_revenue(_t(spark, root, "lead_stages"), _t(spark, root, "payments"), _t(spark, root, "ad_spend"))
