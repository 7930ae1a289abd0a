"""Ledger hygiene and incremental maintenance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import quality as q
from ledgerlens.operators.upsert import MonthlyMrrTable
from ledgerlens.session import shared_folder
from ledgerlens.sources.tables import read_table


def _write_and_read(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write a result table to the shared folder and return it as stored."""
    path = shared_folder(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ledger_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Validation counts per upload, written as a report table."""
    report = q.ledger_quality_report(read_table(spark, root, "uploads"), read_table(spark, root, "payments"))
    return _write_and_read(spark, report, "ledger_quality_report")


def ledger_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The ledger without re-sent copies, written as a clean ledger table."""
    clean = q.deduplicate_ledger(read_table(spark, root, "payments"))
    return _write_and_read(spark, clean, "ledger_dedup")


def late_arrival_restatement(spark: SparkSession, root: str) -> DataFrame:
    """First-reported versus final MRR per tenant and month."""
    return q.late_arrival_restatement(read_table(spark, root, "payments"), read_table(spark, root, "uploads"))


def latest_upload_per_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's newest upload."""
    return q.latest_upload_per_tenant(read_table(spark, root, "uploads"))


def monthly_mrr_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Tenant-by-month MRR table kept current by merging uploads in arrival order."""
    table = MonthlyMrrTable(spark, shared_folder(spark, "monthly_mrr"))
    table.apply(read_table(spark, root, "uploads"), read_table(spark, root, "payments"))
    return table.read()
