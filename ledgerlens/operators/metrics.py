"""Registry metrics of a ledger, per tenant.

Plan: the ledger (with its broadcast reporting clock) is aggregated once per
customer with conditional aggregates; that rollup is aggregated once more per
tenant; metric formulas are arithmetic on the tenant row. Both aggregates are
partial-then-final, so a customer holding a large share of all rows costs only
a map-side combine. Distinct-user counts are ``count_if`` over the rollup's
flags, which avoids the ``Expand`` that many ``count_distinct`` calls cause.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.registry import METRIC_IDS, PLACEHOLDER_VALUES, PROXY_METRICS
from ledgerlens.operators.ledger import BY, Clock, anchors_from_as_of, ledger_rows, with_periods
from ledgerlens.plans.broadcast import broadcast_if



# Aggregates and formulas are written as SQL expression text: each expression
# then costs one call into the JVM to build, instead of one call per operator.
ACT = "coalesce(status = 'active', false)"
CHU = "coalesce(status = 'churned', false)"
TRI = "coalesce(status = 'trial', false)"
REV = "coalesce(revenue, CAST(0 AS DECIMAL(18,2)))"


def _msum(x: str, cond: str | None = None) -> str:
    inner = f"CASE WHEN {cond} THEN {x} END" if cond else x
    return f"coalesce(sum({inner}), CAST(0 AS DECIMAL(28,2)))"


def _flag(cond: str) -> str:
    return f"coalesce(bool_or({cond}), false)"


def _ratio(num: str, den: str, default: str = "0D", scale: str = "1D") -> str:
    """``scale * num / den`` when ``den > 0``, else ``default`` (SQL text)."""
    return (f"CASE WHEN CAST({den} AS DOUBLE) > 0 THEN try_divide(CAST({num} AS DOUBLE) * {scale}, "
            f"CAST({den} AS DOUBLE)) ELSE {default} END")


def _pct(num: str, den: str, default: str = "0D") -> str:
    return _ratio(num, den, default, "100D")


def _exprs(named: dict[str, str]) -> list[Column]:
    return [F.expr(f"{sql} AS {name}") for name, sql in named.items()]


def _row_measures() -> dict[str, str]:
    """Row-level sums and counts that add up across customers."""
    return {
        "n_rows": "count(1)",
        "revenue": _msum(REV),
        "positive_rows": "count_if(revenue > 0)",
        "positive_revenue": _msum("revenue", "revenue > 0"),
        "visitors": "coalesce(sum(visitors), 0)",
        "visitors_n": "count(visitors)",
        "returns": "coalesce(sum(returns), 0)",
        "returns_n": "count(returns)",
        "carts_started": "coalesce(sum(carts_started), 0)",
        "carts_started_n": "count(carts_started)",
        "carts_completed": "coalesce(sum(carts_completed), 0)",
        "fraud_rows": "count_if(is_fraud)",
        "fraud_n": "count(is_fraud)",
        "interest_income": _msum("interest_income"),
        "interest_income_n": "count(interest_income)",
        "interest_expense": _msum("interest_expense"),
        "failed_rows": "count_if(payment_status = 'failed')",
        "payment_status_n": "count(payment_status)",
        "cogs": _msum("cogs"),
        "cogs_n": "count(cogs)",
        "avg_inventory_sum": _msum("avg_inventory"),
        "avg_inventory_n": "count(avg_inventory)",
        "staff_count_sum": _msum("staff_count"),
        "staff_count_n": "count(staff_count)",
        "ticket_rows": "count(support_ticket_text)",
        "active_revenue_all": _msum(REV, ACT),
        "active_rows_with_revenue": f"count_if({ACT} AND revenue IS NOT NULL)",
    }


def _period_measures() -> dict[str, str]:
    """Per-customer aggregates that need the reporting clock."""
    return {
        "revenue_current": _msum(REV, "cur"),
        "revenue_previous": _msum(REV, "prev"),
        "active_revenue_current": _msum(REV, f"{ACT} AND cur"),
        "active_revenue_previous": _msum(REV, f"{ACT} AND prev"),
        "active_revenue_before": _msum(REV, f"{ACT} AND before"),
        "churned_revenue_current": _msum(REV, f"{CHU} AND cur"),
        "active_current": _flag(f"{ACT} AND cur"),
        "active_previous": _flag(f"{ACT} AND prev"),
        "active_before": _flag(f"{ACT} AND before"),
        "churned_current": _flag(f"{CHU} AND cur"),
        "churned_previous": _flag(f"{CHU} AND prev"),
        "any_current": _flag("cur"),
        # Revenue of the customer's first active row (smallest row_id) of each month.
        "first_previous_revenue": f"min_by(revenue, CASE WHEN {ACT} AND prev THEN row_id END)",
        "first_current_revenue": f"min_by(revenue, CASE WHEN {ACT} AND cur THEN row_id END)",
    }


def _customer_measures() -> dict[str, str]:
    return {
        "first_date": "min(date)",
        "last_date": "max(date)",
        "has_active": _flag(ACT),
        "has_churned": _flag(CHU),
        "has_trial": _flag(TRI),
        "last_activity_date": "max(last_activity_date)",
    }


ANCHOR_COLUMNS = ("as_of_date", "current_month_start", "previous_month_start")


def customer_rollup(lp: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """One row per (group, customer) from a ledger that carries period flags."""
    aggs = {**{c: f"first({c})" for c in ANCHOR_COLUMNS}, **_row_measures(), **_customer_measures(),
            **_period_measures()}
    return lp.groupBy(*by, "user_id").agg(*_exprs(aggs)).select(*by, *ANCHOR_COLUMNS, "user_id",
                                                                 *list(aggs)[len(ANCHOR_COLUMNS):])


def tenant_summary(rollup: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per-group totals of the customer rollup (one small row per group)."""
    both = "active_previous AND active_current"
    aggs = {
        **{n: f"sum({n})" for n in _row_measures()},
        **{c: f"first({c})" for c in ANCHOR_COLUMNS},
        "total_users": "count(1)",
        "active_users": "count_if(has_active)",
        "churned_users": "count_if(has_churned)",
        "trial_users": "count_if(has_trial)",
        "new_users": "count_if(any_current)",
        "mrr": "sum(active_revenue_current)",
        "previous_mrr": "sum(active_revenue_previous)",
        "churned_revenue": "sum(churned_revenue_current)",
        "active_revenue_before": "sum(active_revenue_before)",
        "churned_current_users": "count_if(churned_current)",
        "churned_previous_users": "count_if(churned_previous)",
        "active_current_users": "count_if(active_current)",
        "active_previous_users": "count_if(active_previous)",
        "revenue_current_total": "sum(revenue_current)",
        "revenue_previous_total": "sum(revenue_previous)",
        "active_before_users": "count_if(active_before)",
        "pc_current_revenue": _msum("revenue_current", "active_previous"),
        "pc_retained_revenue": _msum("revenue_current", both),
        "pc_churned_revenue": _msum("churned_revenue_current", "active_previous"),
        "both_month_users": f"count_if({both})",
        "upgraded_users": f"count_if({both} AND first_current_revenue > first_previous_revenue)",
        "downgraded_users": f"count_if({both} AND first_current_revenue < first_previous_revenue)",
        "reactivated_users": "count_if(has_churned AND has_active)",
        "converted_trial_users": "count_if(has_trial AND has_active)",
        "multi_row_users": "count_if(n_rows >= 2)",
        "lifetime_months_sum": "sum(CASE WHEN n_rows >= 2 THEN datediff(last_date, first_date) / 30.0D END)",
    }
    return rollup.groupBy(*by).agg(*_exprs(aggs))


def row_totals(ledger: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Row-level sums straight per group, for metrics that need no customer key."""
    return ledger.groupBy(*by).agg(*_exprs(_row_measures()))


def downgrade_revenue(ledger: DataFrame, clock: Clock, by: Sequence[str] = BY) -> DataFrame:
    """Revenue of current-month rows of last month's paying customers whose own
    revenue is below the group's whole previous-month active revenue.

    Only rows of the current and previous month take part (a literal date bound
    reaches the Parquet scan); last month's paying customers and their revenue
    come from the same recent rows, so the customer rollup is not read again.
    """
    recent = with_periods(clock.recent(ledger), by, clock)
    paid_before = recent.filter(F.expr(f"{ACT} AND prev"))
    pr = broadcast_if(paid_before.groupBy(*by).agg(F.expr(f"{_msum(REV)} AS _pr")), clock.groups)
    pc = paid_before.select(*by, "user_id").distinct()
    rows = (recent.filter(F.col("cur")).select(*by, "user_id", "revenue")
                  .join(pc, [*by, "user_id"], "left_semi")
                  .join(pr, list(by))
                  .filter(F.col("revenue") < F.col("_pr")))
    return rows.groupBy(*by).agg(F.expr(f"{_msum('revenue')} AS downgrade_revenue"))


# Intermediate quantities several metrics share, over tenant totals.
_HELPERS = {
    "_mrr": "CAST(mrr AS DOUBLE)",
    "_pr": "CAST(previous_mrr AS DOUBLE)",
    "_arpu": _ratio("active_revenue_all", "active_users"),
    "_sub_len": _ratio("lifetime_months_sum", "multi_row_users", "3D"),
    "_mean_active": _ratio("active_revenue_all", "active_rows_with_revenue"),
    "_churn_rate": _pct("churned_current_users", "active_before_users"),
    "_revenue_churn": _pct("churned_revenue", "active_revenue_before"),
    "_aov": _ratio("positive_revenue", "positive_rows"),
    "_loyalty": _pct("multi_row_users", "total_users"),
    "_dau": "floor(0.3D * active_users)",
    "_fraud": _pct("fraud_rows", "n_rows"),
    "_failure": _pct("failed_rows", "n_rows"),
    "_inv_mean": _ratio("avg_inventory_sum", "avg_inventory_n", "CAST(NULL AS DOUBLE)"),
    "_staff_mean": _ratio("staff_count_sum", "staff_count_n", "CAST(NULL AS DOUBLE)"),
}
_HELPERS_2 = {
    "_ltv": "_mean_active * _sub_len",
    "_cac": "3D * _arpu",
    "_expansion": "greatest(0D, CAST(pc_retained_revenue AS DOUBLE) - _pr)",
}

# Registry formulas over tenant totals and the helpers above.
_FORMULAS = {
    "revenue": "CAST(revenue AS DOUBLE)",
    "mrr": "_mrr",
    "arr": "12D * _mrr",
    "nrr": _pct("pc_current_revenue", "_pr", "100D"),
    "grr": _pct("_pr - CAST(downgrade_revenue AS DOUBLE) - CAST(pc_churned_revenue AS DOUBLE)", "_pr", "100D"),
    "ltv": "_ltv",
    "cac": "_cac",
    "ltv_cac_ratio": _ratio("_ltv", "_cac"),
    "payback_period": _ratio("_cac", "_arpu"),
    "expansion_revenue": "_expansion",
    "downgrade_revenue": "CAST(downgrade_revenue AS DOUBLE)",
    "churned_revenue": "CAST(churned_revenue AS DOUBLE)",
    "average_revenue_per_user": "_arpu",
    "average_revenue_per_paying_user": "_arpu",
    "monthly_growth_rate": _pct("_mrr - _pr", "_pr"),
    "customer_churn_rate": "_churn_rate",
    "revenue_churn_rate": "_revenue_churn",
    "net_churn_rate": "CASE WHEN _pr > 0 THEN _revenue_churn - 100D * _expansion / _pr ELSE 0D END",
    "retention_rate": "100D - _churn_rate",
    "downgrade_rate": _pct("downgraded_users", "both_month_users"),
    "upgrade_rate": _pct("upgraded_users", "both_month_users"),
    "reactivation_rate": _pct("reactivated_users", "churned_users"),
    "active_users": "CAST(active_users AS DOUBLE)",
    "churned_users": "CAST(churned_users AS DOUBLE)",
    "trial_users": "CAST(trial_users AS DOUBLE)",
    "new_users": "CAST(new_users AS DOUBLE)",
    "daily_active_users": "CAST(_dau AS DOUBLE)",
    "weekly_active_users": "CAST(floor(0.6D * active_users) AS DOUBLE)",
    "monthly_active_users": "CAST(active_users AS DOUBLE)",
    "stickiness_ratio": _pct("_dau", "active_users"),
    "trial_conversion_rate": _pct("converted_trial_users", "trial_users"),
    "average_order_value": "_aov",
    "conversion_rate": _pct("positive_rows", "visitors"),
    "cart_abandonment_rate": _pct("CAST(carts_started AS DOUBLE) - CAST(carts_completed AS DOUBLE)",
                                  "carts_started"),
    "return_rate": _pct("returns", "n_rows"),
    "customer_lifetime_value": "_ltv",
    "repurchase_rate": "_loyalty",
    "transaction_volume": "CAST(revenue AS DOUBLE)",
    "average_transaction_value": "_aov",
    "fraud_rate": "_fraud",
    "net_interest_margin": _pct("CAST(interest_income AS DOUBLE) - CAST(interest_expense AS DOUBLE)",
                                "interest_income"),
    "transaction_success_rate": "100D - _fraud",
    "average_subscription_length": "_sub_len",
    "payment_failure_rate": "_failure",
    "dunning_success_rate": "100D - _failure",
    "inventory_turnover": "CASE WHEN _inv_mean > 0 THEN CAST(cogs AS DOUBLE) / _inv_mean ELSE 0D END",
    "staff_efficiency": "CASE WHEN _staff_mean > 0 THEN CAST(revenue AS DOUBLE) / _staff_mean ELSE 0D END",
    "footfall": "CAST(visitors AS DOUBLE)",
    "average_check": "_aov",
    "loyalty_rate": "_loyalty",
    "support_ticket_volume": "CAST(ticket_rows AS DOUBLE)",
}


def with_metric_columns(summary: DataFrame) -> DataFrame:
    """Tenant totals plus one column per data-driven registry metric (and the
    shared helper columns). Without a ``downgrade_revenue`` column the two
    metrics that need it are left out."""
    formulas = dict(_FORMULAS)
    if "downgrade_revenue" not in summary.columns:
        formulas.pop("grr")
        formulas.pop("downgrade_revenue")
    step1 = summary.selectExpr("*", *[f"{sql} AS {n}" for n, sql in _HELPERS.items()])
    step2 = step1.selectExpr("*", *[f"{sql} AS {n}" for n, sql in _HELPERS_2.items()])
    kept = [c for c in step2.columns if c not in formulas]
    return step2.selectExpr(*kept, *[f"{sql} AS {n}" for n, sql in formulas.items()])


# Optional ledger columns behind each metric: with no value in a tenant's rows
# the metric falls back to its default and is marked unavailable.
_INPUT_PRESENCE = {
    "conversion_rate": "visitors_n",
    "cart_abandonment_rate": "carts_started_n",
    "return_rate": "returns_n",
    "fraud_rate": "fraud_n",
    "transaction_success_rate": "fraud_n",
    "net_interest_margin": "interest_income_n",
    "payment_failure_rate": "payment_status_n",
    "dunning_success_rate": "payment_status_n",
    "inventory_turnover": "cogs_n",
    "staff_efficiency": "staff_count_n",
    "footfall": "visitors_n",
}


def _summary(ledger: DataFrame, by: Sequence[str], anchors: "DataFrame | Clock | None",
             with_downgrade: bool) -> DataFrame:
    rows = ledger_rows(ledger)
    clock = anchors if isinstance(anchors, Clock) else Clock(rows, by, anchors)
    summary = tenant_summary(customer_rollup(with_periods(rows, by, clock), by), by)
    if with_downgrade:
        dg = downgrade_revenue(rows, clock, by)
        summary = (summary.join(dg, list(by), "left")
                          .withColumn("downgrade_revenue",
                                      F.coalesce("downgrade_revenue", F.lit(0).cast("decimal(28,2)"))))
    return summary


def tenant_metrics(ledger: DataFrame, by: Sequence[str] = BY, with_downgrade: bool = True,
                   anchors: "DataFrame | Clock | None" = None) -> DataFrame:
    """Wide table: one row per group with every data-driven registry metric.

    Unused columns are pruned by the optimizer, so callers select what they need.
    """
    wide = with_metric_columns(_summary(ledger, by, anchors, with_downgrade))
    metrics = [n for n in _FORMULAS if n in wide.columns]
    presence = sorted(set(_INPUT_PRESENCE.values()))
    return wide.select(*by, *ANCHOR_COLUMNS, *metrics, *presence)


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def registry_metric_values(ledger: DataFrame, by: Sequence[str] = BY,
                           reference_constants: bool = True,
                           anchors: "DataFrame | Clock | None" = None,
                           metrics: Sequence[str] | None = None,
                           measured: DataFrame | None = None) -> DataFrame:
    """All 67 registry metrics in long form ``(position, metric_id, value, basis)``.

    ``basis`` is ``measured`` for values computed from the ledger, ``proxy`` for
    fixed rules over other metrics, ``constant`` for the sixteen placeholder
    numbers (or ``unavailable`` with a null value when ``reference_constants``
    is false) and ``unavailable`` where the metric's input column is empty.
    ``metrics`` keeps only those ids; the aggregates nothing needs are pruned.
    ``measured`` (columns ``by``, metric_id, value) has values for the placeholders,
    measured elsewhere: they take the place of the fixed numbers, and a placeholder
    without one is ``unavailable``.
    """
    wanted = set(METRIC_IDS if metrics is None else metrics)
    unknown = wanted - set(METRIC_IDS)
    if unknown:
        raise ValueError(f"unknown metric id(s): {', '.join(sorted(unknown))}")
    wide = tenant_metrics(ledger, by, anchors=anchors,
                          with_downgrade=bool(wanted & {"grr", "downgrade_revenue"}))
    entries = []
    for pos, mid in enumerate(METRIC_IDS, start=1):
        if mid not in wanted:
            continue
        if mid in PLACEHOLDER_VALUES:
            value = f"CAST({PLACEHOLDER_VALUES[mid]!r} AS DOUBLE)" if reference_constants else "CAST(NULL AS DOUBLE)"
            basis = "'constant'" if reference_constants else "'unavailable'"
        else:
            value = mid
            basis = "'proxy'" if mid in PROXY_METRICS else "'measured'"
            if mid in _INPUT_PRESENCE:
                basis = f"CASE WHEN {_INPUT_PRESENCE[mid]} > 0 THEN {basis} ELSE 'unavailable' END"
        entries.append(f"named_struct('position', {pos}, 'metric_id', {_sql_text(mid)}, "
                       f"'value', {value}, 'basis', {basis})")
    values = wide.selectExpr(*by, f"inline(array({', '.join(entries)}))")
    if measured is None:
        return values
    known = measured.select(*by, "metric_id", F.col("value").alias("_measured"))
    fixed = F.col("metric_id").isin(*PLACEHOLDER_VALUES)
    return values.join(known, [*by, "metric_id"], "left").select(
        *by, "position", "metric_id", F.when(fixed, F.col("_measured")).otherwise(F.col("value")).alias("value"),
        F.when(~fixed, F.col("basis")).when(F.col("_measured").isNull(), "unavailable").otherwise("measured").alias("basis"))


# Dashboard delta keys in display order. The first five compare real months;
# the rest pair the current value with a fixed rule for the previous one.
DELTA_KEYS = ("mrr", "revenue", "active_users", "churned_users", "arpu", "customer_churn_rate",
              "nrr", "ltv", "cac", "payback_period", "average_order_value", "conversion_rate")
_MONTHLY_PAIRS = {
    "mrr": ("CAST(mrr AS DOUBLE)", "CAST(previous_mrr AS DOUBLE)"),
    "revenue": ("CAST(revenue_current_total AS DOUBLE)", "CAST(revenue_previous_total AS DOUBLE)"),
    "active_users": ("CAST(active_current_users AS DOUBLE)", "CAST(active_previous_users AS DOUBLE)"),
    "churned_users": ("CAST(churned_current_users AS DOUBLE)", "CAST(churned_previous_users AS DOUBLE)"),
    "arpu": (_ratio("mrr", "active_current_users"), _ratio("previous_mrr", "active_previous_users")),
}
_PROXY_PREVIOUS = {"customer_churn_rate": "{c}", "nrr": "100D", "ltv": "{c} * 0.9D", "cac": "{c} * 1.1D",
                   "payback_period": "{c} * 1.2D", "average_order_value": "{c} * 0.95D",
                   "conversion_rate": "{c} * 0.9D"}


def delta_pct(current: str, previous: str) -> str:
    """Percent change (SQL text); 100 when there was nothing before and something now."""
    c, p = f"({current})", f"({previous})"
    return f"CASE WHEN {p} > 0 THEN 100D * ({c} - {p}) / {p} WHEN {c} > 0 THEN 100D ELSE 0D END"


def _delta_entry(key: str, current: str, previous: str, basis: str) -> str:
    return (f"named_struct('metric_id', '{key}', 'current', {current}, 'previous', {previous}, "
            f"'delta_pct', {delta_pct(current, previous)}, 'basis', '{basis}')")


def period_deltas(ledger: DataFrame, by: Sequence[str] = BY,
                  anchors: "DataFrame | Clock | None" = None) -> DataFrame:
    """Month-over-month change of the twelve dashboard keys, by the product's rules.

    Five keys compare the current month with the previous one; the other seven
    pair the current value with an invented previous value (basis ``proxy``).
    """
    wide = with_metric_columns(_summary(ledger, by, anchors, with_downgrade=False))
    entries = [_delta_entry(k, *_MONTHLY_PAIRS[k], "measured") for k in DELTA_KEYS[:5]]
    entries += [_delta_entry(k, k, _PROXY_PREVIOUS[k].format(c=k), "proxy") for k in DELTA_KEYS[5:]]
    return wide.selectExpr(*by, f"inline(array({', '.join(entries)}))")


def measured_period_deltas(ledger: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Dashboard deltas where every previous value is measured.

    The five monthly keys already compare two real months. The seven others are
    recomputed on the ledger as it stood at the end of the previous month: rows
    dated before the current month, with the clock fixed at that month's last day.
    Without such rows the previous value and the change are null (``unavailable``).
    """
    rows = ledger_rows(ledger)
    base = period_deltas(rows, by)
    as_of = rows.groupBy(*by).agg(F.max("date").alias("_t"))
    earlier = anchors_from_as_of(as_of.select(
        *by, F.date_sub(F.trunc("_t", "MM"), 1).alias("as_of_date")))
    wide = tenant_metrics(rows, by, anchors=earlier)
    keys = DELTA_KEYS[5:]
    then = wide.selectExpr(*by, "inline(array(" + ", ".join(
        f"named_struct('metric_id', '{k}', '_then', CAST({k} AS DOUBLE))" for k in keys) + "))")
    joined = base.join(then, [*by, "metric_id"], "left")
    in_keys = "metric_id IN (" + ", ".join(f"'{k}'" for k in keys) + ")"
    previous = f"CASE WHEN {in_keys} THEN _then ELSE previous END"
    return joined.selectExpr(*by, "metric_id", "current", f"{previous} AS previous",
                             f"CASE WHEN {previous} IS NOT NULL THEN {delta_pct('current', previous)} END AS delta_pct",
                             f"CASE WHEN {previous} IS NOT NULL THEN 'measured' ELSE 'unavailable' END AS basis")
