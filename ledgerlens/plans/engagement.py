"""Product-usage jobs over app events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import engagement as e
from ledgerlens.sources.tables import read_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "app_events")


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Measured DAU, WAU, MAU and stickiness per tenant and day."""
    return e.daily_active_users(_events(spark, root))


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of each user split at more than thirty minutes of silence."""
    return e.user_sessions(_events(spark, root))


def session_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per user, average session duration and bounce rate per tenant."""
    return e.session_metrics(e.user_sessions(_events(spark, root)))


def feature_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Percent of each tenant's users who used each feature."""
    return e.feature_adoption(_events(spark, root))


def time_to_value(spark: SparkSession, root: str) -> DataFrame:
    """Users going from signup to a first purchase and the mean days it took."""
    return e.time_to_value(_events(spark, root))


def approx_monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active users per tenant and month."""
    return e.approx_monthly_active_users(_events(spark, root))
