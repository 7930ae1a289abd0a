"""State kept between micro-batches of a ``foreachBatch`` stream.

Structured Streaming's checkpoint makes each micro-batch id run to a commit
once, but a batch may be re-run after a failure. ``BatchStore`` makes the
batch's table writes idempotent: every table is written as a new version folder
and the batch becomes visible only when one marker naming the batch id and the
version of every table is written. A re-run of a committed batch is skipped; a
batch that stopped before its marker left nothing visible.

Two kinds of tables are kept: *versioned* tables, replaced whole by each batch
(used for small state such as the open-event window), and *appended* tables,
where each batch adds one part (used for emitted results).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.fs import read_text, write_text_atomic


class BatchStore:
    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, str]):
        self.spark, self.path, self.schemas = spark, path.rstrip("/"), schemas

    def _marker(self) -> str:
        return f"{self.path}/_committed.json"

    def state(self) -> dict:
        text = read_text(self.spark, self._marker())
        return json.loads(text) if text else {"batch": -1, "versions": {}, "parts": {}, "meta": {}}

    def last_batch(self) -> int:
        return self.state()["batch"]

    def meta(self) -> dict:
        return self.state()["meta"]

    def read(self, name: str) -> DataFrame:
        st = self.state()
        if name in st["versions"]:
            return self.spark.read.schema(self.schemas[name]).parquet(
                f"{self.path}/{name}/v{st['versions'][name]}")
        parts = st["parts"].get(name, [])
        if parts:
            # Parts live under batch=<id>; uncommitted parts are filtered out.
            df = self.spark.read.parquet(f"{self.path}/{name}")
            cols = self.spark.createDataFrame([], self.schemas[name]).columns
            return df.filter(F.col("batch").isin(*parts)).select(*cols)
        return self.spark.createDataFrame([], self.schemas[name])

    def commit(self, batch_id: int, replace: dict[str, DataFrame] | None = None,
               append: dict[str, DataFrame] | None = None, meta: dict | None = None,
               partition_by: dict[str, list[str]] | None = None) -> bool:
        """Write this batch's tables and make them visible together. Returns
        False (writing nothing) when the batch was already committed."""
        st = self.state()
        if batch_id <= st["batch"]:
            return False
        for name, df in (replace or {}).items():
            df.write.mode("overwrite").parquet(f"{self.path}/{name}/v{batch_id}")
            st["versions"][name] = batch_id
        for name, df in (append or {}).items():
            writer = df.write.mode("overwrite")
            if partition_by and name in partition_by:
                writer = writer.partitionBy(*partition_by[name])
            writer.parquet(f"{self.path}/{name}/batch={batch_id}")
            st["parts"].setdefault(name, []).append(batch_id)
        st["batch"] = batch_id
        st["meta"] = {**st["meta"], **(meta or {})}
        write_text_atomic(self.spark, self._marker(), json.dumps(st))
        return True
