"""Snapshots of files as they land in the inbox (``tenant_id=<t>/<name>.csv``).

Files are independent, so there is no state beyond the stream's own record of
which files it has read: each micro-batch conforms its new files and appends one
snapshot per accepted file. The batch's part becomes visible only with its commit, and a
re-run of a committed batch is skipped, so every accepted file yields one snapshot even
across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.snapshots import build_snapshots
from ledgerlens.sources.csv_inbox import read_inbox
from ledgerlens.streaming.state import BatchStore

# Ledger columns the snapshot operators read, with their types.
LEDGER_TYPES = {
    "row_id": "bigint", "upload_id": "bigint", "tenant_id": "string", "user_id": "bigint", "date": "date",
    "revenue": "decimal(18,2)", "status": "string", "last_activity_date": "date",
    "support_ticket_text": "string", "visitors": "bigint", "returns": "bigint", "carts_started": "bigint",
    "carts_completed": "bigint", "is_fraud": "boolean", "interest_income": "decimal(18,2)",
    "interest_expense": "decimal(18,2)", "payment_status": "string", "cogs": "decimal(18,2)",
    "avg_inventory": "decimal(18,2)", "staff_count": "decimal(18,2)", "plan_type": "string",
}


def inbox_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Whole files of the inbox as a stream: one row per file with its text."""
    src = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True) \
               .load(inbox)
    path = F.col("_metadata.file_path")
    return src.select(path.alias("path"), F.col("value").alias("body"),
                      F.col("_metadata.file_modification_time").alias("received_at"))


def conform_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger rows and upload records of the accepted ones of a set of inbox files."""
    raw = files.select(F.xxhash64("path").alias("file_id"),
                       F.regexp_extract("path", r"tenant_id=([^/]+)/", 1).alias("tenant_id"),
                       "path", "body", "received_at")
    rows, rejected, _ = read_inbox(raw, [c for c in LEDGER_TYPES if c not in ("row_id", "upload_id", "tenant_id")])
    rows = rows.withColumn("upload_id", F.col("file_id")).withColumn("row_id", F.col("line_number").cast("bigint"))
    ledger = rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c)
                           for c, t in LEDGER_TYPES.items()])
    uploads = raw.join(rejected, "file_id", "left_anti").select(F.col("file_id").alias("upload_id"), "tenant_id",
                         F.regexp_extract("path", r"([^/]+)$", 1).alias("filename"),
                         F.col("received_at").alias("uploaded_at"))
    return ledger, uploads


class InboxSnapshotStream:
    def __init__(self, spark: SparkSession, state_path: str, accounts: DataFrame):
        self.accounts = accounts
        self.store = BatchStore(spark, state_path, {"snapshots": None})

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.store.last_batch():
            return
        files = batch.cache()
        ledger, uploads = conform_files(files)
        snaps = build_snapshots(ledger, uploads, self.accounts)
        self.store.commit(batch_id, append={"snapshots": snaps})
        files.unpersist()

    def result(self) -> DataFrame:
        st = self.store.state()
        parts = st["parts"].get("snapshots", [])
        spark = self.accounts.sparkSession
        if not parts:
            return spark.createDataFrame([], T.StructType([]))
        return spark.read.parquet(f"{self.store.path}/snapshots").filter(F.col("batch").isin(*parts)) \
                    .drop("batch")
