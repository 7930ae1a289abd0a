"""Per-tenant metric jobs over the payments ledger.

Each job takes a session and the folder holding the stored tables and returns
a lazy DataFrame with one row per tenant (or per tenant and key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import as_double, guarded_pct, guarded_ratio, money_sum
from ledgerlens.functions.registry import PLACEHOLDER_VALUES
from ledgerlens.operators import metrics as m
from ledgerlens.operators.ledger import is_active, ledger_rows, revenue_or_zero, with_periods
from ledgerlens.sources.tables import read_table


def _payments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payments")


def period_anchors(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's reporting clock and the row counts of its two months."""
    ledger = ledger_rows(_payments(spark, root))
    lp = with_periods(ledger)
    counts = lp.groupBy("tenant_id").agg(
        F.first("as_of_date").alias("as_of_date"),
        F.first("current_month_start").alias("current_month_start"),
        F.first("previous_month_start").alias("previous_month_start"),
        F.count_if("cur").alias("current_rows"),
        F.count_if("prev").alias("previous_rows"))
    return counts


def customer_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per customer of each tenant."""
    lp = with_periods(ledger_rows(_payments(spark, root)))
    r = m.customer_rollup(lp)
    return r.select("tenant_id", "user_id", "n_rows", "first_date", "last_date", "has_active",
                    "has_churned", "has_trial",
                    as_double("revenue").alias("revenue_total"),
                    as_double("revenue_current").alias("revenue_current"),
                    as_double("revenue_previous").alias("revenue_previous"),
                    as_double("active_revenue_previous").alias("active_revenue_previous"),
                    "active_current", "last_activity_date")


def _wide(spark: SparkSession, root: str, downgrade: bool = False) -> DataFrame:
    return m.tenant_metrics(_payments(spark, root), with_downgrade=downgrade)


def segment_mrr_growth_churn(spark: SparkSession, root: str) -> DataFrame:
    """Current MRR, growth over last month and customer churn rate per tenant."""
    lp = with_periods(ledger_rows(_payments(spark, root)))
    w = m.with_metric_columns(m.tenant_summary(m.customer_rollup(lp)))
    return w.selectExpr("tenant_id", "as_of_date", "mrr", "CAST(previous_mrr AS DOUBLE) AS previous_mrr",
                        "monthly_growth_rate", "customer_churn_rate")


def revenue_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, MRR, ARR, previous MRR, churned revenue, ARPU and MRR growth per tenant."""
    lp = with_periods(ledger_rows(_payments(spark, root)))
    w = m.with_metric_columns(m.tenant_summary(m.customer_rollup(lp)))
    return w.selectExpr("tenant_id", "revenue", "mrr", "arr", "CAST(previous_mrr AS DOUBLE) AS previous_mrr",
                        "churned_revenue", "average_revenue_per_user", "monthly_growth_rate")


def net_revenue_retention(spark: SparkSession, root: str) -> DataFrame:
    """NRR, GRR, expansion and downgrade revenue of last month's paying customers."""
    w = _wide(spark, root, downgrade=True)
    return w.select("tenant_id", "nrr", "grr", "expansion_revenue", "downgrade_revenue")


def churn_rates(spark: SparkSession, root: str) -> DataFrame:
    """Customer, revenue and net churn rates and the retention rate per tenant."""
    w = _wide(spark, root)
    return w.select("tenant_id", "customer_churn_rate", "revenue_churn_rate", "net_churn_rate",
                    "retention_rate")


def user_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """User counts by status and this month, with the proxy DAU/WAU/MAU rules."""
    lp = with_periods(ledger_rows(_payments(spark, root)))
    s = m.tenant_summary(m.customer_rollup(lp))
    dau = F.floor(F.lit(0.3) * F.col("active_users"))
    return s.select("tenant_id", "total_users", "active_users", "churned_users", "trial_users",
                    "new_users", dau.cast("bigint").alias("daily_active_users"),
                    F.floor(F.lit(0.6) * F.col("active_users")).cast("bigint")
                    .alias("weekly_active_users"),
                    F.col("active_users").alias("monthly_active_users"),
                    guarded_pct(dau, F.col("active_users")).alias("stickiness_ratio"))


def plan_change_rates(spark: SparkSession, root: str) -> DataFrame:
    """Upgrade, downgrade, reactivation and trial conversion rates per tenant."""
    w = _wide(spark, root)
    return w.select("tenant_id", "upgrade_rate", "downgrade_rate", "reactivation_rate",
                    "trial_conversion_rate")


def lifetime_value_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Average subscription length, LTV and the proxy CAC, LTV/CAC and payback."""
    ledger = ledger_rows(_payments(spark, root))
    users = ledger.groupBy("tenant_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("d0"), F.max("date").alias("d1"),
        F.bool_or(is_active()).alias("act"),
        money_sum(revenue_or_zero(), is_active()).alias("act_rev"),
        F.count_if(is_active() & F.col("revenue").isNotNull()).alias("act_rows"))
    s = users.groupBy("tenant_id").agg(
        F.count_if(F.col("n") >= 2).alias("multi"),
        F.sum(F.when(F.col("n") >= 2, F.datediff("d1", "d0") / 30.0)).alias("months"),
        F.count_if("act").alias("active_users"),
        F.sum("act_rev").alias("act_rev"), F.sum("act_rows").alias("act_rows"))
    sub_len = guarded_ratio(F.col("months"), F.col("multi"), 3.0)
    ltv = guarded_ratio(F.col("act_rev"), F.col("act_rows")) * sub_len
    arpu = guarded_ratio(F.col("act_rev"), F.col("active_users"))
    cac = F.lit(3.0) * arpu
    return s.select("tenant_id", sub_len.alias("average_subscription_length"), ltv.alias("ltv"),
                    cac.alias("cac"), guarded_ratio(ltv, cac).alias("ltv_cac_ratio"),
                    guarded_ratio(cac, arpu).alias("payback_period"))


def commerce_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Average order value, conversion, cart abandonment, returns and loyalty per tenant."""
    ledger = ledger_rows(_payments(spark, root))
    per_user = ledger.groupBy("tenant_id", "user_id").agg(
        *[F.expr(f"{sql} AS {n}") for n, sql in m._row_measures().items()
          if n in ("n_rows", "positive_rows", "positive_revenue", "visitors", "returns",
                   "carts_started", "carts_completed")])
    s = per_user.groupBy("tenant_id").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("positive_rows").alias("positive_rows"),
        F.sum("positive_revenue").alias("positive_revenue"), F.sum("visitors").alias("visitors"),
        F.sum("returns").alias("returns"), F.sum("carts_started").alias("carts_started"),
        F.sum("carts_completed").alias("carts_completed"),
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("n_rows") >= 2).alias("multi"))
    return s.select(
        "tenant_id",
        guarded_ratio(F.col("positive_revenue"), F.col("positive_rows")).alias("average_order_value"),
        guarded_pct(F.col("positive_rows"), F.col("visitors")).alias("conversion_rate"),
        guarded_pct(as_double("carts_started") - as_double("carts_completed"),
                    F.col("carts_started")).alias("cart_abandonment_rate"),
        guarded_pct(F.col("returns"), F.col("n_rows")).alias("return_rate"),
        guarded_pct(F.col("multi"), F.col("users")).alias("loyalty_rate"))


def finance_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Fraud rate, net interest margin, success, payment failure and dunning proxy."""
    s = m.row_totals(ledger_rows(_payments(spark, root)))
    fraud = guarded_pct(F.col("fraud_rows"), F.col("n_rows"))
    failure = guarded_pct(F.col("failed_rows"), F.col("n_rows"))
    return s.select(
        "tenant_id", fraud.alias("fraud_rate"),
        guarded_pct(as_double("interest_income") - as_double("interest_expense"),
                    F.col("interest_income")).alias("net_interest_margin"),
        (F.lit(100.0) - fraud).alias("transaction_success_rate"),
        failure.alias("payment_failure_rate"),
        (F.lit(100.0) - failure).alias("dunning_success_rate"))


def operations_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Inventory turnover, staff efficiency, footfall and support ticket volume."""
    s = m.row_totals(ledger_rows(_payments(spark, root)))
    inv = guarded_ratio(F.col("avg_inventory_sum"), F.col("avg_inventory_n"), None)
    staff = guarded_ratio(F.col("staff_count_sum"), F.col("staff_count_n"), None)
    return s.select(
        "tenant_id",
        F.when(inv > 0, as_double("cogs") / inv).otherwise(F.lit(0.0)).alias("inventory_turnover"),
        F.when(staff > 0, as_double("revenue") / staff).otherwise(F.lit(0.0))
        .alias("staff_efficiency"),
        F.col("visitors").cast("bigint").alias("footfall"),
        F.col("ticket_rows").cast("bigint").alias("support_ticket_volume"))


def placeholder_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The sixteen fixed-number registry metrics for every tenant, basis ``constant``."""
    tenants = ledger_rows(_payments(spark, root)).select("tenant_id").distinct()
    entries = [F.struct(F.lit(k).alias("metric_id"), F.lit(v).cast("double").alias("value"))
               for k, v in PLACEHOLDER_VALUES.items()]
    return tenants.select("tenant_id", F.inline(F.array(*entries))) \
                  .withColumn("basis", F.lit("constant"))


def registry_metric_values(spark: SparkSession, root: str) -> DataFrame:
    """All 67 registry metrics per tenant in long form, in registry order."""
    return m.registry_metric_values(_payments(spark, root))


def period_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of the twelve dashboard keys."""
    return m.period_deltas(_payments(spark, root))


def measured_period_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard deltas with every previous value measured as of last month's end."""
    return m.measured_period_deltas(_payments(spark, root))
