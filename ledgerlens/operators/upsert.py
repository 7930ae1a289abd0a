"""An incrementally maintained tenant-by-month MRR table.

Uploads are applied in arrival order (uploaded_at, then upload_id). Each apply
takes every upload not yet applied, finds the (tenant, month) cells its active
rows touch, recomputes exactly those cells from all applied uploads and merges
them into the table. Because a cell is recomputed rather than incremented,
applying an upload twice changes nothing, and a batch of uploads gives the same
table as applying them one by one.

The table is kept as numbered versions under one folder; a version becomes
current only when its marker file is written, so a run stopped half-way leaves
the previous version (and its applied-upload watermark) in force and the next
run resumes from there.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import as_double, money_sum
from ledgerlens.operators.ledger import BY, is_active, ledger_rows, revenue_or_zero
from ledgerlens.sources.fs import read_text, write_text_atomic

SCHEMA = "tenant_id string, month_start date, mrr double, customers bigint, last_upload_id bigint"


class MonthlyMrrTable:
    """A versioned month table stored under ``path`` (a folder every executor reaches)."""

    def __init__(self, spark: SparkSession, path: str, by: Sequence[str] = BY):
        self.spark, self.path, self.by = spark, path.rstrip("/"), list(by)

    def _marker(self) -> str:
        return f"{self.path}/_current.json"

    def state(self) -> dict:
        """The current version number and the last applied upload as
        (uploaded_at in epoch microseconds, upload_id)."""
        text = read_text(self.spark, self._marker())
        if text is None:
            return {"version": 0, "mark": None}
        return json.loads(text)

    def read(self) -> DataFrame:
        st = self.state()
        if st["version"] == 0:
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.parquet(f"{self.path}/v{st['version']}")

    def apply(self, uploads: DataFrame, payments: DataFrame, until: tuple | None = None) -> int:
        """Apply every upload after the watermark (and up to ``until``, an
        (uploaded_at epoch microseconds, upload_id) pair, when given).
        Returns the number of uploads applied."""
        st = self.state()
        order = F.struct(F.unix_micros("uploaded_at").alias("t"), F.col("upload_id").alias("u"))
        pending = uploads.select("upload_id", "uploaded_at")
        if st["mark"] is not None:
            pending = pending.filter(order > _mark(st["mark"]))
        if until is not None:
            pending = pending.filter(order <= _mark(until))
        last = pending.agg(F.max(order).alias("m"), F.count(F.lit(1)).alias("n")).first()
        if last["n"] == 0:
            return 0
        new_mark = [int(last["m"]["t"]), int(last["m"]["u"])]
        pending = pending.filter(order <= _mark(new_mark))
        rows = (ledger_rows(payments).filter(is_active())
                .withColumn("month_start", F.trunc("date", "MM")))
        keys = [*self.by, "month_start"]
        touched = rows.join(pending.select("upload_id"), "upload_id", "left_semi") \
                      .select(*keys).distinct()
        applied = uploads.select("upload_id", "uploaded_at").filter(order <= _mark(new_mark))
        cells = (rows.join(touched, keys, "left_semi")
                     .join(applied, "upload_id")
                     .groupBy(*keys)
                     .agg(as_double(money_sum(revenue_or_zero())).alias("mrr"),
                          F.count_distinct("user_id").alias("customers"),
                          F.max_by("upload_id", F.struct("uploaded_at", "upload_id"))
                          .alias("last_upload_id")))
        merged = self.read().join(touched, keys, "left_anti").unionByName(cells)
        version = st["version"] + 1
        merged.write.mode("overwrite").parquet(f"{self.path}/v{version}")
        write_text_atomic(self.spark, self._marker(), json.dumps({"version": version, "mark": new_mark}))
        return int(last["n"])


def _mark(mark: Sequence[int]):
    return F.struct(F.lit(mark[0]).cast("bigint").alias("t"), F.lit(mark[1]).cast("bigint").alias("u"))
