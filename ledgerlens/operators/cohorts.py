"""Cohorts and monthly revenue series.

Everything here starts from a customer-month aggregate (one row per tenant,
customer and calendar month), built with a partial-then-final ``groupBy``. A
customer's months are few, so windows over one customer's months stay small even
when that customer holds a large share of all ledger rows; windows over a whole
tenant only ever run on tables with one row per month or per cohort cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import as_double, guarded_pct, month_index, money_sum
from ledgerlens.operators.ledger import BY, is_active, is_churned, ledger_rows, revenue_or_zero, with_periods


def customer_months(ledger: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """One row per (group, customer, month) with its active and total revenue and status flags."""
    return (ledger_rows(ledger)
            .groupBy(*by, "user_id", F.trunc("date", "MM").alias("month_start"))
            .agg(money_sum(revenue_or_zero(), is_active()).alias("active_revenue"),
                 money_sum(revenue_or_zero()).alias("revenue"),
                 F.bool_or(is_active()).alias("has_active"),
                 F.bool_or(is_churned()).alias("has_churned")))


def retention_band(pct: Column) -> Column:
    """Dashboard retention band: high at 80+, medium at 50+, low above 0, none at 0."""
    return (F.when(pct >= 80, "high").when(pct >= 50, "medium").when(pct > 0, "low")
             .otherwise("none"))


def cohort_retention(ledger: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Customers of each first month seen again at each later calendar-month offset.

    ``retention_pct`` is the share of the cohort's offset-0 customers, rounded
    to one decimal half to even; offset 0 is always 100.
    """
    cm = customer_months(ledger, by).select(*by, "user_id", "month_start")
    user_w = Window.partitionBy(*by, "user_id")
    cells = (cm.withColumn("cohort_month", F.min("month_start").over(user_w))
               .withColumn("month_offset", (month_index("month_start")
                                            - month_index("cohort_month")).cast("int"))
               .groupBy(*by, "cohort_month", "month_offset")
               .agg(F.count(F.lit(1)).alias("users")))
    size_w = Window.partitionBy(*by, "cohort_month")
    base = F.max(F.when(F.col("month_offset") == 0, F.col("users"))).over(size_w)
    return cells.select(*by, "cohort_month", "month_offset", "users",
                        F.bround(guarded_pct(F.col("users"), base), 1).alias("retention_pct"))


def cohort_matrix(cohorts: DataFrame, by: Sequence[str] = BY,
                  value: str = "retention_pct") -> DataFrame:
    """Wide cohort table: one column ``m<offset>`` per offset seen in any cohort, gaps 0."""
    offsets = sorted(r[0] for r in cohorts.select("month_offset").distinct().collect())
    wide = (cohorts.groupBy(*by, "cohort_month").pivot("month_offset", offsets)
                   .agg(F.first(value)))
    wide = wide.select(*by, "cohort_month", *[F.col(f"`{o}`").alias(f"m{o}") for o in offsets])
    return wide.fillna(0)


def mrr_history(ledger: DataFrame, anchors: DataFrame, by: Sequence[str] = BY,
                months: int = 6) -> DataFrame:
    """Active revenue of each of the ``months`` calendar months ending with the
    current one, oldest first (position 1), zero for months without rows."""
    spine = anchors.select(*by, F.posexplode(F.sequence(
        F.add_months("current_month_start", -(months - 1)), F.col("current_month_start"),
        F.expr("INTERVAL 1 MONTH"))).alias("pos", "month_start"))
    monthly = (ledger_rows(ledger).filter(is_active())
               .groupBy(*by, F.trunc("date", "MM").alias("month_start"))
               .agg(money_sum(revenue_or_zero()).alias("value")))
    return (spine.join(monthly, [*by, "month_start"], "left")
                 .select(*by, (F.col("pos") + 1).cast("int").alias("position"), "month_start",
                         F.date_format("month_start", "MMM").alias("month_label"),
                         F.coalesce(as_double("value"), F.lit(0.0)).alias("value")))


def _month_spine(bounds: DataFrame, by: Sequence[str], lo: str, hi: str) -> DataFrame:
    return bounds.select(*by, F.explode(F.sequence(F.col(lo), F.col(hi),
                                                   F.expr("INTERVAL 1 MONTH"))).alias("month_start"))


def mrr_movements(ledger: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Monthly MRR bridge from each customer's active revenue.

    For every month from a group's first to its last active month: opening,
    new, reactivated, expansion, contraction, churned and closing MRR, with
    opening + new + reactivated + expansion - contraction - churned = closing.
    """
    paying = (customer_months(ledger, by).filter(F.col("has_active"))
              .select(*by, "user_id", "month_start", F.col("active_revenue").alias("m")))
    w = Window.partitionBy(*by, "user_id").orderBy("month_start")
    prev_month, prev_m = F.lag("month_start").over(w), F.lag("m").over(w)
    next_month = F.lead("month_start").over(w)
    steps = paying.select(
        *by, "user_id", "month_start", "m",
        (prev_month == F.add_months("month_start", -1)).alias("continuing"),
        prev_month.isNotNull().alias("seen_before"), prev_m.alias("m_prev"),
        F.coalesce(next_month != F.add_months("month_start", 1), F.lit(True)).alias("leaves"))
    zero = F.lit(0).cast("decimal(28,2)")
    cont = F.coalesce(F.col("continuing"), F.lit(False))
    diff = F.col("m") - F.col("m_prev")
    moves = steps.select(
        *by, "month_start", F.col("m").alias("closing"),
        F.when(~F.col("seen_before"), F.col("m")).otherwise(zero).alias("new"),
        F.when(F.col("seen_before") & ~cont, F.col("m")).otherwise(zero).alias("reactivated"),
        F.when(cont, F.greatest(diff, zero)).otherwise(zero).alias("expansion"),
        F.when(cont, F.greatest(-diff, zero)).otherwise(zero).alias("contraction"),
        zero.alias("churned"))
    churn = steps.filter("leaves").select(
        *by, F.add_months("month_start", 1).alias("month_start"), *[zero.alias(c) for c in (
            "closing", "new", "reactivated", "expansion", "contraction")],
        F.col("m").alias("churned"))
    parts = ["closing", "new", "reactivated", "expansion", "contraction", "churned"]
    totals = moves.unionByName(churn).groupBy(*by, "month_start").agg(
        *[F.sum(c).alias(c) for c in parts])
    bounds = paying.groupBy(*by).agg(F.min("month_start").alias("lo"),
                                     F.max("month_start").alias("hi"))
    spine = _month_spine(bounds, by, "lo", "hi")
    filled = spine.join(totals, [*by, "month_start"], "left").select(
        *by, "month_start", *[F.coalesce(F.col(c), zero).alias(c) for c in parts])
    opening = F.coalesce(F.lag("closing").over(Window.partitionBy(*by).orderBy("month_start")), zero)
    return filled.select(*by, "month_start", as_double(opening).alias("opening"),
                         *[as_double(c).alias(c) for c in parts[1:]],
                         as_double("closing").alias("closing"))


def textbook_revenue_retention(ledger: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Textbook monthly retention from the MRR bridge, per group and month.

    For each month after a group's first active month: net revenue retention
    ``100 * (opening + expansion - contraction - churned) / opening``, gross
    revenue retention ``100 * (opening - contraction - churned) / opening``
    (null without opening MRR), and logo churn: the percent of last month's
    paying customers without an active row this month.
    """
    moves = mrr_movements(ledger, by)
    paying = (customer_months(ledger, by).filter(F.col("has_active"))
              .select(*by, "user_id", "month_start"))
    nxt = F.lead("month_start").over(Window.partitionBy(*by, "user_id").orderBy("month_start"))
    logos = (paying.withColumn("_stays", F.coalesce(nxt == F.add_months("month_start", 1), F.lit(False)))
                   .groupBy(*by, F.add_months("month_start", 1).alias("month_start"))
                   .agg(F.count(F.lit(1)).alias("opening_customers"),
                        F.count_if(~F.col("_stays")).alias("churned_customers")))
    o = F.nullif(F.col("opening"), F.lit(0.0))
    first = moves.groupBy(*by).agg(F.min("month_start").alias("_first_month"))
    after_first = moves.join(first, list(by)).filter(F.col("month_start") > F.col("_first_month"))
    return (after_first.join(logos, [*by, "month_start"], "left")
                 .select(*by, "month_start", "opening",
                         (F.lit(100.0) * (o + F.col("expansion") - F.col("contraction") - F.col("churned")) / o)
                         .alias("net_revenue_retention"),
                         (F.lit(100.0) * (o - F.col("contraction") - F.col("churned")) / o)
                         .alias("gross_revenue_retention"),
                         F.coalesce("opening_customers", F.lit(0)).cast("bigint").alias("opening_customers"),
                         F.coalesce("churned_customers", F.lit(0)).cast("bigint").alias("churned_customers"),
                         guarded_pct(F.col("churned_customers"), F.col("opening_customers"))
                         .alias("logo_churn_rate")))


def churn_rate_by_plan(ledger: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Customer churn rate of the current month per group and plan.

    A customer's plan is the plan of their newest ledger row that names one
    (null when none). ``base_customers`` have an active row before the current
    month, ``churned_customers`` a churned row in it; ``churn_rate`` is
    ``100 * churned / base`` (0 without a base), the registry's churn rule
    split by plan.
    """
    lp = with_periods(ledger_rows(ledger), by)
    customers = lp.groupBy(*by, "user_id").agg(
        F.coalesce(F.bool_or(is_active() & F.col("before")), F.lit(False)).alias("base"),
        F.coalesce(F.bool_or(is_churned() & F.col("cur")), F.lit(False)).alias("churned"),
        F.max_by("plan_type", F.when(F.col("plan_type").isNotNull(), F.col("row_id"))).alias("plan_type"))
    s = customers.groupBy(*by, "plan_type").agg(F.count_if("base").alias("base_customers"),
                                                F.count_if("churned").alias("churned_customers"))
    return (s.filter((F.col("base_customers") > 0) | (F.col("churned_customers") > 0))
             .select(*by, "plan_type", "base_customers", "churned_customers",
                     guarded_pct(F.col("churned_customers"), F.col("base_customers")).alias("churn_rate")))


def monthly_metric_history(ledger: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Headline metrics as they would have been reported at the end of each month.

    For month M (with ledger rows) only rows up to M's end matter: MRR of M and
    of the month before, active users of M, customer churn rate of M against
    everyone active before M, and NRR of last month's paying customers.
    """
    cm = customer_months(ledger, by)
    w = Window.partitionBy(*by, "user_id").orderBy("month_start")
    um = cm.withColumn("paid_last_month", F.coalesce(
        (F.lag("month_start").over(w) == F.add_months("month_start", -1))
        & F.lag("has_active").over(w), F.lit(False)))
    months = um.groupBy(*by, "month_start").agg(
        money_sum("active_revenue").alias("mrr"),
        F.count_if("has_active").alias("active_users"),
        F.count_if("has_churned").alias("churned_users"),
        money_sum("revenue", F.col("paid_last_month")).alias("retained"))
    # Customers whose first active month is M join the churn base of every later month.
    firsts = (cm.filter("has_active").groupBy(*by, "user_id")
                .agg(F.min("month_start").alias("month_start"))
                .groupBy(*by, "month_start").agg(F.count(F.lit(1)).alias("first_payers")))
    tenant_w = Window.partitionBy(*by).orderBy("month_start")
    base = F.coalesce(F.sum("first_payers").over(
        tenant_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    prev = months.select(*by, F.add_months("month_start", 1).alias("month_start"),
                         F.col("mrr").alias("previous_mrr"))
    j = (months.join(firsts, [*by, "month_start"], "full")
               .withColumn("base_users", base)
               .filter(F.col("mrr").isNotNull())
               .join(prev, [*by, "month_start"], "left"))
    pm = F.coalesce(as_double("previous_mrr"), F.lit(0.0))
    return j.select(*by, "month_start", as_double("mrr").alias("mrr"), pm.alias("previous_mrr"),
                    "active_users",
                    guarded_pct(F.col("churned_users"), F.col("base_users"))
                    .alias("customer_churn_rate"),
                    guarded_pct(F.col("retained"), pm, 100.0).alias("nrr"))


def monthly_revenue_by_segment(ledger: DataFrame, by: Sequence[str] = BY,
                               segments: Sequence[str] = ("plan_type", "acquisition_channel")
                               ) -> DataFrame:
    """Active revenue, paying customers and payments per group, month and segment."""
    return (ledger_rows(ledger).filter(is_active())
            .groupBy(*by, F.trunc("date", "MM").alias("month_start"), *segments)
            .agg(as_double(money_sum(revenue_or_zero())).alias("revenue"),
                 F.count_distinct("user_id").alias("customers"),
                 F.count(F.lit(1)).alias("payments")))


def cohort_revenue_curve(ledger: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Cumulative active revenue per cohort customer by months since joining."""
    cm = customer_months(ledger, by)
    users = cm.groupBy(*by, "user_id").agg(F.min("month_start").alias("cohort_month"))
    last = cm.groupBy(*by).agg(F.max("month_start").alias("last_month"))
    sizes = users.groupBy(*by, "cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    spine = (sizes.join(last, list(by))
             .select(*by, "cohort_month", "cohort_users",
                     F.explode(F.sequence(F.lit(0), (month_index("last_month")
                                                     - month_index("cohort_month")).cast("int")))
                     .alias("month_offset")))
    revenue = (cm.filter("has_active").join(users, [*by, "user_id"])
               .groupBy(*by, "cohort_month",
                        (month_index("month_start") - month_index("cohort_month"))
                        .cast("int").alias("month_offset"))
               .agg(money_sum("active_revenue").alias("revenue")))
    cells = spine.join(revenue, [*by, "cohort_month", "month_offset"], "left") \
                 .withColumn("revenue", F.coalesce(as_double("revenue"), F.lit(0.0)))
    cum = F.sum("revenue").over(Window.partitionBy(*by, "cohort_month").orderBy("month_offset")
                                .rowsBetween(Window.unboundedPreceding, 0))
    return cells.select(*by, "cohort_month", "month_offset", "cohort_users", "revenue",
                        (cum / F.col("cohort_users")).alias("cumulative_revenue_per_user"))


def revenue_concentration(ledger: DataFrame, by: Sequence[str] = BY, top: int = 10) -> DataFrame:
    """The ``top`` customers of each group by all-time active revenue and their share.

    The rank filter is planned as a window group limit, so each task keeps only
    its local top rows before the shuffle by group.
    """
    users = (ledger_rows(ledger).filter(is_active())
             .groupBy(*by, "user_id").agg(money_sum(revenue_or_zero()).alias("revenue")))
    totals = users.groupBy(*by).agg(F.sum("revenue").alias("total"))
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("revenue"), "user_id"))
    best = users.withColumn("rank", rank).filter(F.col("rank") <= top)
    share = F.when(F.col("total") != 0, F.lit(100.0) * as_double("revenue") / as_double("total"))
    cum = F.sum("share_pct").over(Window.partitionBy(*by).orderBy("rank")
                                  .rowsBetween(Window.unboundedPreceding, 0))
    return (best.join(totals, list(by)).withColumn("share_pct", share)
                .select(*by, F.col("rank").cast("int").alias("rank"), "user_id",
                        as_double("revenue").alias("revenue"), "share_pct",
                        cum.alias("cumulative_share_pct")))
