"""Held-out quality of the learned models (area under the ROC curve)."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerlens.plans import models


def _auc(df, col):
    data = df.select(F.col(col).alias("p"), F.col("label").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label").evaluate(data)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_churn_propensity_auc(spark, data_dir, folder):
    out = models.churn_propensity_model(spark, os.path.join(data_dir, folder)).cache()
    assert out.filter(F.col("month_start") < "2024-07-01").count() == 0
    assert out.filter(~F.col("churn_probability").between(0, 1)).count() == 0
    assert _auc(out, "churn_probability") >= 0.65


# The smaller tables have about sixty labelled comments to learn from.
@pytest.mark.parametrize("folder, least", [("sf0.1", 0.70), ("sf0.01", 0.60), ("odd", 0.60)])
def test_promoter_comment_auc(spark, data_dir, folder, least):
    out = models.promoter_comment_model(spark, os.path.join(data_dir, folder)).cache()
    assert out.filter(~F.col("promoter_probability").between(0, 1)).count() == 0
    assert _auc(out, "promoter_probability") >= least
