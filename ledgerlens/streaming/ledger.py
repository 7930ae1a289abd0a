"""Streaming month totals of the ledger (active revenue, paying customers, rows).

Each micro-batch aggregates its own rows per (tenant, month, customer) and adds
their revenue and number to the months they fall in, late rows to old months.
The customers that a month has not seen before are appended to the known ones, so
that each counts once; no batch reads earlier revenue again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import as_double, money_sum
from ledgerlens.operators.ledger import is_active, ledger_rows, revenue_or_zero
from ledgerlens.streaming.state import BatchStore

BY = ("tenant_id",)


class LedgerMonthTotalsStream:
    SCHEMAS = {
        "customer_months": "tenant_id string, month_start date, user_id bigint",
        "months": "tenant_id string, month_start date, revenue decimal(38,2), customers bigint, rows bigint",
    }

    def __init__(self, spark: SparkSession, state_path: str, by: Sequence[str] = BY):
        self.store = BatchStore(spark, state_path, self.SCHEMAS)
        self.by = list(by)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.store.last_batch():
            return
        month, customer = [*self.by, "month_start"], [*self.by, "month_start", "user_id"]
        delta = (ledger_rows(batch).filter(is_active()).withColumn("month_start", F.trunc("date", "MM"))
                 .groupBy(*customer).agg(money_sum(revenue_or_zero()).alias("revenue"), F.count(F.lit(1)).alias("rows")))
        known = self.store.read("customer_months").select(*[F.col(c).alias(f"_{c}") for c in customer])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in customer]
        marked = delta.join(known, same, "left").withColumn("new", F.col("_user_id").isNull()).select(
            *customer, "revenue", "rows", "new").cache()
        changes = marked.select(*month, "revenue", F.col("new").cast("bigint").alias("customers"), "rows")
        months = self.store.read("months").unionByName(changes).groupBy(*month).agg(
            *[F.sum(c).alias(c) for c in ("revenue", "customers", "rows")])
        months = months.withColumn("revenue", F.col("revenue").cast("decimal(38,2)"))
        self.store.commit(batch_id, replace={"months": months},
                          append={"customer_months": marked.filter("new").select(*customer)})
        marked.unpersist()

    def result(self) -> DataFrame:
        return self.store.read("months").select(*self.by, "month_start", as_double("revenue").alias("mrr"), "customers", "rows")
