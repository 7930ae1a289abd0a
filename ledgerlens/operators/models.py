"""Learned models trained and applied with Spark ML.

* Churn propensity: which paying customers churn next month, from features of
  the customer's ledger up to the end of the month.
* Promoter comments: whether a survey comment comes from a promoter, from the
  words of the comment alone.

Both train on earlier periods and score later ones, so their quality can be
measured on held-out rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import as_double, money_sum, month_index
from ledgerlens.functions.lexicons import CHURN_WORDS
from ledgerlens.operators.ledger import BY, deal_rows, is_active, is_churned, is_trial, ledger_rows, revenue_or_zero
from ledgerlens.operators.risk import mentions_any

CHURN_FEATURES = ("log_revenue", "revenue_change", "tenure_months", "active_months", "churned_before",
                  "trial_before", "rows", "tickets", "negative_tickets", "failed_payments",
                  "days_since_activity", "gap_months", "paid_last_month", "revenue_share_of_peak")


def churn_examples(ledger: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """One example per (group, customer, month M) with an active row in M and M
    before the group's latest month. Features look only at rows dated up to the
    end of M; ``label`` is 1 when the customer has a churned row in M + 1."""
    rows = ledger_rows(ledger)
    ticket = F.col("support_ticket_text")
    told = rows.select(*by, "user_id", "date", "revenue", "status", "payment_status", "last_activity_date",
                       ticket.isNotNull().alias("ticket"), mentions_any(ticket, CHURN_WORDS).alias("negative"))
    cm = (deal_rows(told, rows, *by, "user_id").groupBy(*by, "user_id", F.trunc("date", "MM").alias("month_start"))
              .agg(as_double(money_sum(revenue_or_zero(), is_active())).alias("active_revenue"),
                   F.bool_or(is_active()).alias("active"), F.bool_or(is_churned()).alias("churned"),
                   F.bool_or(is_trial()).alias("trial"), F.count(F.lit(1)).alias("rows"),
                   F.count_if("ticket").alias("tickets"),
                   F.count_if("negative").alias("negative_tickets"),
                   F.count_if(F.col("payment_status") == "failed").alias("failed_payments"),
                   F.max("last_activity_date").alias("last_activity")))
    latest = rows.groupBy(*by).agg(F.trunc(F.max("date"), "MM").alias("_latest"))
    w = Window.partitionBy(*by, "user_id").orderBy("month_start")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    prev_month, prev_rev = F.lag("month_start").over(w), F.lag("active_revenue").over(w)
    next_month, next_churned = F.lead("month_start").over(w), F.lead("churned").over(w)
    idx = month_index("month_start")
    feats = cm.select(
        *by, "user_id", "month_start", "active",
        F.log1p(F.greatest(F.col("active_revenue"), F.lit(0.0))).alias("log_revenue"),
        F.coalesce(F.col("active_revenue") - prev_rev, F.lit(0.0)).alias("revenue_change"),
        (idx - month_index(F.min("month_start").over(w))).cast("double").alias("tenure_months"),
        F.count_if("active").over(upto).cast("double").alias("active_months"),
        F.coalesce(F.count_if("churned").over(before), F.lit(0)).cast("double").alias("churned_before"),
        F.coalesce(F.bool_or("trial").over(upto), F.lit(False)).cast("double").alias("trial_before"),
        F.col("rows").cast("double").alias("rows"), F.col("tickets").cast("double").alias("tickets"),
        F.col("negative_tickets").cast("double").alias("negative_tickets"),
        F.col("failed_payments").cast("double").alias("failed_payments"),
        F.coalesce(F.datediff(F.last_day("month_start"), F.max("last_activity").over(upto)), F.lit(60))
        .cast("double").alias("days_since_activity"),
        F.coalesce(idx - month_index(prev_month), F.lit(0)).cast("double").alias("gap_months"),
        F.coalesce(prev_month == F.add_months("month_start", -1), F.lit(False)).cast("double")
        .alias("paid_last_month"),
        F.coalesce(F.col("active_revenue") / F.nullif(F.max("active_revenue").over(upto), F.lit(0.0)),
                   F.lit(0.0)).alias("revenue_share_of_peak"),
        F.coalesce((next_month == F.add_months("month_start", 1)) & next_churned, F.lit(False))
        .cast("int").alias("label"))
    return (feats.filter("active").join(latest, list(by))
                 .filter(F.col("month_start") < F.col("_latest")).drop("_latest", "active"))


def churn_propensity(ledger: DataFrame, split: dt.date = dt.date(2024, 7, 1),
                     by: Sequence[str] = BY, seed: int = 7) -> DataFrame:
    """Train on examples before ``split`` and return every later example with
    its churn probability and label."""
    examples = churn_examples(ledger, by).checkpoint()
    train = examples.filter(F.col("month_start") < F.lit(split))
    test = examples.filter(F.col("month_start") >= F.lit(split))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="features"),
        # Trees are grown together, one distributed pass per depth level.
        RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=50, maxDepth=6,
                               seed=seed)])
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select(*by, "user_id", "month_start",
                         vector_to_array("probability")[1].alias("churn_probability"), "label")


def comment_examples(answers: DataFrame) -> DataFrame:
    return (answers.filter(F.col("comment").isNotNull() & F.col("nps_score").between(0, 10))
                   .select("response_id", "tenant_id", "answered_at",
                           F.lower(F.trim("comment")).alias("text"),
                           (F.col("nps_score") >= 9).cast("int").alias("label")))


def promoter_comments(answers: DataFrame, split: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Train on comments answered before ``split`` (UTC) and return every later
    comment with the probability that its author is a promoter.

    A logistic regression over the words and word pairs of the labelled comments.
    """
    examples = comment_examples(answers)
    cut = F.to_timestamp(F.lit(split.strftime("%Y-%m-%d %H:%M:%S")))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=1 << 14),
        HashingTF(inputCol="pairs", outputCol="pair_counts", numFeatures=1 << 14),
        VectorAssembler(inputCols=["word_counts", "pair_counts"], outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=0.1, maxIter=100)])
    scored = pipeline.fit(examples.filter(F.col("answered_at") < cut)).transform(
        examples.filter(F.col("answered_at") >= cut))
    return scored.select("response_id", "tenant_id", vector_to_array("probability")[1].alias("promoter_probability"), "label")
