"""Ledger hygiene: validation counts, removal of re-sent rows, late arrivals.

Tenants re-send rows in later uploads (same values, new ``row_id`` and
``upload_id``). Copies are found by grouping on every content column (which
compares nulls as equal). Nearly every row is a group of its own, so rows are
dealt to tasks by content first, and each task groups a bounded number of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import as_double, money_sum
from ledgerlens.operators.ledger import BY, STATUSES, deal_rows, is_active, ledger_rows, revenue_or_zero
from ledgerlens.plans.broadcast import small_side

IDENTITY_COLUMNS = ("row_id", "upload_id")


def content_columns(payments: DataFrame) -> list[str]:
    return [c for c in payments.columns if c not in IDENTITY_COLUMNS]


def deduplicate_ledger(payments: DataFrame) -> DataFrame:
    """The ledger without re-sent copies; every other row is kept unchanged.

    Grouping by the content columns keeps the identity of the first copy
    (smallest row_id).
    """
    content = content_columns(payments)
    first = F.min_by(F.struct(*IDENTITY_COLUMNS), F.col("row_id")).alias("_first")
    kept = deal_rows(payments, payments, *content).groupBy(*content).agg(first)
    return kept.select(*[F.col(f"_first.{c}").alias(c) if c in IDENTITY_COLUMNS else F.col(c)
                         for c in payments.columns])


def ledger_quality_report(uploads: DataFrame, payments: DataFrame) -> DataFrame:
    """Per upload: rows, missing required values, unknown statuses, refunds and re-sent rows.

    A row is re-sent when an equal row has a smaller row_id. Each set of equal
    rows is reduced to its first copy's upload; an upload's
    re-sent rows are its rows minus the first copies it holds.
    """
    content = content_columns(payments)
    firsts = (deal_rows(payments, payments, *content).groupBy(*content)
                      .agg(F.min_by("upload_id", F.col("row_id")).alias("upload_id"))
                      .groupBy("upload_id").agg(F.count(F.lit(1)).alias("_firsts")))
    per_upload = payments.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("user_id").isNull()).alias("n_missing_user"),
        F.count_if(F.col("date").isNull()).alias("n_missing_date"),
        F.count_if(F.col("revenue").isNull()).alias("n_missing_revenue"),
        F.count_if(~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False))).alias("n_bad_status"),
        F.count_if(F.col("revenue") < 0).alias("n_negative_revenue"))
    per_upload = (per_upload.join(firsts, "upload_id", "left")
                            .withColumn("n_resent", F.col("n_rows") - F.coalesce("_firsts", F.lit(0))))
    counts = ["n_rows", "n_missing_user", "n_missing_date", "n_missing_revenue", "n_bad_status",
              "n_negative_revenue", "n_resent"]
    return (uploads.select("upload_id", "tenant_id", "uploaded_at")
                   .join(per_upload, "upload_id", "left")
                   .select("upload_id", "tenant_id", "uploaded_at",
                           *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]))


def late_arrival_restatement(payments: DataFrame, uploads: DataFrame,
                             by: Sequence[str] = BY) -> DataFrame:
    """First-reported versus final MRR per group and month.

    A row is reported on time when its upload arrived before the first day of
    the second month after the row's month (00:00 UTC).
    """
    arrivals = small_side(uploads.select("upload_id", F.col("uploaded_at").alias("_arrived")))
    rows = (ledger_rows(payments).filter(is_active())
            .join(arrivals, "upload_id", "left")
            .withColumn("month_start", F.trunc("date", "MM")))
    deadline = F.to_timestamp(F.add_months("month_start", 2))
    on_time = F.coalesce(F.col("_arrived") < deadline, F.lit(False))
    s = rows.groupBy(*by, "month_start").agg(
        money_sum(revenue_or_zero(), on_time).alias("first"),
        money_sum(revenue_or_zero()).alias("final"),
        F.count_if(~on_time).alias("late_rows"))
    return s.select(*by, "month_start", as_double("first").alias("first_reported_mrr"),
                    as_double("final").alias("final_mrr"),
                    as_double(F.col("final") - F.col("first")).alias("restated_amount"),
                    F.col("late_rows").cast("bigint").alias("late_rows"))


def latest_upload_per_tenant(uploads: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Each tenant's newest upload (greatest uploaded_at, then greatest upload_id)."""
    cols = ["upload_id", "filename", "file_format", "uploaded_at"]
    best = uploads.groupBy(*by).agg(
        F.max_by(F.struct(*cols), F.struct("uploaded_at", "upload_id")).alias("_u"))
    return best.select(*by, *[F.col(f"_u.{c}").alias(c) for c in cols])
