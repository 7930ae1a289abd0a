"""The ledger and its reporting clock.

A ledger row is a payment or status record of one customer of one tenant. The
reporting clock of a tenant is its latest payment date ``T`` (never the wall
clock); the current month starts at ``CS`` (first day of T's month) and the
previous one at ``PS``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans.broadcast import fetch_bounded, small_side

BY = ("tenant_id",)
#: Ledger rows that one task aggregates or sorts, about, where keys are nearly as many as rows.
ROWS_PER_TASK = 250_000
STATUSES = ("active", "churned", "trial")
OPTIONAL_COLUMNS = {
    **dict.fromkeys(("row_id", "upload_id", "visitors", "returns", "carts_started", "carts_completed"), "bigint"),
    **dict.fromkeys(("interest_income", "interest_expense", "cogs", "avg_inventory", "staff_count"), "decimal(18,2)"),
    **dict.fromkeys(("support_ticket_text", "payment_status", "plan_type", "acquisition_channel", "region", "category",
                     "product_name"), "string"),
    "last_activity_date": "date", "is_fraud": "boolean",
}


def ledger_rows(payments: DataFrame) -> DataFrame:
    """Rows usable for metrics: both a customer id and a date are present.

    A ledger need not have the optional columns; absent ones are null.
    """
    absent = {c: F.lit(None).cast(t) for c, t in OPTIONAL_COLUMNS.items() if c not in payments.columns}
    return payments.withColumns(absent).filter(F.col("user_id").isNotNull() & F.col("date").isNotNull())


def deal_rows(rows: DataFrame, ledger: DataFrame, *keys: str) -> DataFrame:
    """``rows``, taken from ``ledger``, dealt to tasks by ``keys``: the more rows the ledger has, the more tasks.

    A file of many million rows is read by one task. Aggregates by customer or
    row would fill that task's memory with nearly every row of the file.
    """
    return rows.repartition(ledger.count() // ROWS_PER_TASK + 2, *keys)


def period_anchors(ledger: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """One row per group: ``as_of_date`` (T), ``current_month_start`` and ``previous_month_start``."""
    return anchors_from_as_of(ledger.groupBy(*by).agg(F.max("date").alias("as_of_date")))


def fixed_anchors(ledger: DataFrame, as_of, by: Sequence[str] = BY) -> DataFrame:
    """Anchors with the same clock ``as_of`` (a date) for every group: rows
    dated later are dropped by ``with_periods``."""
    return anchors_from_as_of(ledger.select(*by).distinct()
                              .withColumn("as_of_date", F.lit(as_of).cast("date")))


def anchors_from_as_of(as_of: DataFrame) -> DataFrame:
    cs = F.trunc("as_of_date", "MM")
    return as_of.withColumn("current_month_start", cs).withColumn(
        "previous_month_start", F.add_months(cs, -1))


class Clock:
    """The reporting clocks of all groups, materialised once.

    ``table`` is the anchor table (a broadcast local relation when small),
    ``groups`` its row count (None when above the broadcast bound), and
    ``earliest_previous`` the earliest previous-month start over all groups: a
    literal lower bound on the dates any current or previous-month question
    needs, which the Parquet scan uses to skip older row groups.
    """

    def __init__(self, ledger: DataFrame, by: Sequence[str] = BY, anchors: DataFrame | None = None):
        anchors = period_anchors(ledger, by) if anchors is None else anchors
        pdf = fetch_bounded(anchors)
        if pdf is not None:
            self.groups = len(pdf)
            self.table = F.broadcast(anchors.sparkSession.createDataFrame(pdf, schema=anchors.schema))
            self.earliest_previous = pdf["previous_month_start"].min() if len(pdf) else None
        else:
            self.groups = None
            stats = anchors.agg(F.min("previous_month_start").alias("lo")).first()
            self.table, self.earliest_previous = anchors, stats["lo"]

    def recent(self, ledger: DataFrame) -> DataFrame:
        """Ledger rows that can fall in some group's current or previous month."""
        if self.earliest_previous is None:
            return ledger
        return ledger.filter(F.col("date") >= F.lit(self.earliest_previous))


def with_periods(ledger: DataFrame, by: Sequence[str] = BY,
                 anchors: "DataFrame | Clock | None" = None) -> DataFrame:
    """Attach T, CS, PS and the row flags ``cur``, ``prev``, ``before``.

    The anchor table has one row per group, so it is broadcast after a size
    check; the ledger itself is never shuffled for this step. Rows dated after
    a supplied ``as_of_date`` are dropped.
    """
    if isinstance(anchors, Clock):
        table = anchors.table
    else:
        table = small_side(period_anchors(ledger, by) if anchors is None else anchors)
    lp = ledger.join(table, list(by))
    lp = lp.filter(F.col("date") <= F.col("as_of_date"))
    return (lp.withColumn("cur", F.col("date") >= F.col("current_month_start"))
              .withColumn("prev", (F.col("date") >= F.col("previous_month_start"))
                          & (F.col("date") < F.col("current_month_start")))
              .withColumn("before", F.col("date") < F.col("current_month_start")))


def is_status(status: str) -> Column:
    """Exact status match (case and spaces matter); a null status matches nothing."""
    return F.coalesce(F.col("status") == status, F.lit(False))


def is_active() -> Column:
    return is_status("active")


def is_churned() -> Column:
    return is_status("churned")


def is_trial() -> Column:
    return is_status("trial")


def revenue_or_zero() -> Column:
    """Revenue with a missing value counted as 0."""
    return F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(18,2)"))
