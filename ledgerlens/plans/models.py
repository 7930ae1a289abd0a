"""Model jobs: churn propensity and promoter comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import models
from ledgerlens.sources.tables import read_table


def churn_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Churn probability of each paying customer-month from July 2024 on."""
    return models.churn_propensity(read_table(spark, root, "payments"))


def promoter_comment_model(spark: SparkSession, root: str) -> DataFrame:
    """Promoter probability of each survey comment answered from July 2024 on."""
    return models.promoter_comments(read_table(spark, root, "survey_answers"))
