"""Customer-level measures joined across sources: health profile, trial
conversion and payment recovery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import as_double, guarded_pct, money_sum
from ledgerlens.operators.engagement import known_user_events
from ledgerlens.operators.ledger import BY, is_active, is_trial, ledger_rows, revenue_or_zero


def customer_health_profile(ledger: DataFrame, tickets: DataFrame, answers: DataFrame,
                            events: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """One row per ledger customer: last payment, active revenue, tickets (open
    ones too), latest valid NPS answer, distinct product events and the last one.

    Every source is first reduced to one row per customer with a
    partial-then-final aggregate; the reduced tables are then joined.
    """
    keys = [*by, "user_id"]
    pay = ledger_rows(ledger).groupBy(*keys).agg(
        F.max(F.when(is_active(), F.col("date"))).alias("last_payment_date"),
        as_double(money_sum(revenue_or_zero(), is_active())).alias("active_revenue"))
    tk = tickets.filter(F.col("user_id").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("resolved_at").isNull()).alias("open_tickets"))
    sv = (answers.filter(F.col("user_id").isNotNull() & F.col("nps_score").between(0, 10))
                 .groupBy(*keys).agg(F.max_by("nps_score", F.struct("answered_at", "response_id"))
                                     .alias("latest_nps")))
    ev = known_user_events(events).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("events"), F.max("ts").alias("last_event_at"))
    out = pay.join(tk, keys, "left").join(sv, keys, "left").join(ev, keys, "left")
    return out.select(*keys, "last_payment_date", "active_revenue",
                      F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"),
                      F.coalesce("open_tickets", F.lit(0)).cast("bigint").alias("open_tickets"),
                      F.col("latest_nps").cast("int").alias("latest_nps"),
                      F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                      "last_event_at")


def trial_to_paid(ledger: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Share of trial customers who later paid, and the mean days from the first
    trial row to the first paid active row on or after it."""
    days = (ledger_rows(ledger)
            .groupBy(*by, "user_id", "date")
            .agg(F.bool_or(is_trial()).alias("trial"),
                 F.bool_or(is_active() & (F.col("revenue") > 0)).alias("paid")))
    first_trial = F.min(F.when(F.col("trial"), F.col("date"))).over(Window.partitionBy(*by, "user_id"))
    users = (days.withColumn("t", first_trial).filter(F.col("t").isNotNull())
                 .groupBy(*by, "user_id")
                 .agg(F.first("t").alias("t"),
                      F.min(F.when(F.col("paid") & (F.col("date") >= F.col("t")), F.col("date"))).alias("p")))
    s = users.groupBy(*by).agg(F.count(F.lit(1)).alias("trial_users"),
                               F.count("p").alias("converted_users"),
                               F.avg(F.datediff("p", "t")).alias("mean_days_to_paid"))
    return s.select(*by, "trial_users", "converted_users",
                    guarded_pct(F.col("converted_users"), F.col("trial_users")).alias("conversion_pct"),
                    F.col("mean_days_to_paid").cast("double").alias("mean_days_to_paid"))


def dunning_recovery(ledger: DataFrame, by: Sequence[str] = BY, days: int = 30) -> DataFrame:
    """Share of failed payments whose customer pays successfully within ``days``
    days (same day included).

    Rows are first reduced to one per customer and day; a range window over the
    customer's days then looks ahead for a success.
    """
    per_day = (ledger_rows(ledger)
               .groupBy(*by, "user_id", "date")
               .agg(F.count_if(F.col("payment_status") == "failed").alias("failed"),
                    F.bool_or(F.col("payment_status") == "success").alias("success")))
    day_no = F.datediff("date", F.lit("1970-01-01"))
    ahead = (Window.partitionBy(*by, "user_id").orderBy(day_no).rangeBetween(0, days))
    recovered = F.max(F.col("success").cast("int")).over(ahead)
    s = (per_day.withColumn("_rec", F.coalesce(recovered, F.lit(0))).filter(F.col("failed") > 0)
                .groupBy(*by).agg(F.sum("failed").alias("failed_payments"),
                                  F.sum(F.when(F.col("_rec") == 1, F.col("failed")).otherwise(0))
                                  .alias("recovered_payments")))
    return s.select(*by, F.col("failed_payments").cast("bigint").alias("failed_payments"),
                    F.col("recovered_payments").cast("bigint").alias("recovered_payments"),
                    (F.lit(100.0) * F.col("recovered_payments") / F.col("failed_payments"))
                    .alias("recovery_rate"))
