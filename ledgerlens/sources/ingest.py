"""Exactly-once ingestion of an inbox of CSV files into ledger tables.

Each run processes the files not yet committed, writes its conformed rows,
rejections and quarantined lines under a new batch number, and only then
commits the batch with a marker file. Readers see committed batches only, so a
run stopped midway leaves no visible output and the next run redoes it; a
committed file is never read again.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.csv_inbox import OUTPUT_SCHEMA, read_inbox
from ledgerlens.sources.fs import list_names, write_text_atomic

PARTS = ("rows", "rejected", "quarantined", "files")
_EMPTY = {
    "rows": OUTPUT_SCHEMA,
    "rejected": "file_id bigint, reason string",
    "quarantined": "file_id bigint, line_number int, tenant_id string, reason string",
    "files": "file_id bigint",
}


class InboxIngest:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def committed(self) -> list[int]:
        names = list_names(self.spark, f"{self.path}/_commits")
        return sorted(int(n.split(".")[0]) for n in names if n.endswith(".json"))

    def _read(self, part: str) -> DataFrame:
        batches = self.committed()
        if not batches:
            return self.spark.createDataFrame([], _EMPTY[part])
        df = self.spark.read.parquet(*[f"{self.path}/{part}/batch={b}" for b in batches])
        return df

    def rows(self) -> DataFrame:
        return self._read("rows")

    def rejected(self) -> DataFrame:
        return self._read("rejected")

    def quarantined(self) -> DataFrame:
        return self._read("quarantined")

    def run(self, raw_files: DataFrame) -> int:
        """Ingest every file not yet committed; returns the number of files taken."""
        done = self._read("files")
        new = raw_files.join(done, "file_id", "left_anti").cache()
        n = new.count()
        if n == 0:
            new.unpersist()
            return 0
        batch = (max(self.committed()) + 1) if self.committed() else 0
        rows, rejected, quarantined = read_inbox(new)
        outputs = {"rows": rows, "rejected": rejected, "quarantined": quarantined,
                   "files": new.select("file_id")}
        for part, df in outputs.items():
            df.write.mode("overwrite").parquet(f"{self.path}/{part}/batch={batch}")
        write_text_atomic(self.spark, f"{self.path}/_commits/{batch}.json",
                          json.dumps({"batch": batch, "files": n}))
        new.unpersist()
        return n
