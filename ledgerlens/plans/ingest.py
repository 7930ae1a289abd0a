"""Ingestion jobs: the CSV inbox, exported spreadsheet rows, and metrics of both together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.metrics import registry_metric_values
from ledgerlens.session import shared_folder
from ledgerlens.sources.ingest import InboxIngest
from ledgerlens.sources.ledger import imported_ledger
from ledgerlens.sources.sheets import normalize_sheet, rows_to_table
from ledgerlens.sources.tables import read_table


def ingest_csv_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Conform every uploaded CSV file of the inbox into ledger rows, exactly once."""
    inbox = InboxIngest(spark, shared_folder(spark, "csv_inbox"))
    inbox.run(read_table(spark, root, "raw_files"))
    return inbox.rows()


def ingest_sheet_exports(spark: SparkSession, root: str) -> DataFrame:
    """Exported spreadsheet rows normalised into ledger rows and written as a table."""
    rows = normalize_sheet(rows_to_table(read_table(spark, root, "sheet_rows")))
    path = shared_folder(spark, "sheet_ledger")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def imports_to_metrics(spark: SparkSession, root: str) -> DataFrame:
    """All registry metrics of each tenant, from its uploaded CSV files and exported spreadsheets as one ledger."""
    return registry_metric_values(imported_ledger(ingest_csv_uploads(spark, root), ingest_sheet_exports(spark, root)))
