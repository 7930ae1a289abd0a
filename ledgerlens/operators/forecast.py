"""Approximate revenue quantiles and a per-tenant MRR trend forecast.

Both are aggregations: quantiles use Spark's mergeable percentile sketch, and
the forecast fits an ordinary least-squares line per tenant from five running
sums (n, sum x, sum y, sum xy, sum x^2), so every tenant is fitted in one
``groupBy`` without collecting any series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import as_double, money_sum, month_index
from ledgerlens.operators.ledger import BY, is_active, ledger_rows, revenue_or_zero


def approx_revenue_quantiles(ledger: DataFrame, by: Sequence[str] = BY,
                             quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate payment-size quantiles per group and month (values taken
    from the data; rank error at most n / accuracy)."""
    paid = ledger_rows(ledger).filter(is_active() & (F.col("revenue") > 0))
    q = F.percentile_approx(F.col("revenue").cast("double"), list(quantiles), accuracy)
    s = paid.groupBy(*by, F.trunc("date", "MM").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_payments"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return s.select(*by, "month_start", "n_payments", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def monthly_mrr_series(ledger: DataFrame, by: Sequence[str] = BY, complete_only: bool = True) -> DataFrame:
    """Active revenue per group and calendar month, every month from the first
    active month on (zero where empty). With ``complete_only`` the clock's own
    month is left out unless the clock is its last day."""
    rows = ledger_rows(ledger)
    clock = rows.groupBy(*by).agg(F.max("date").alias("_t"))
    last_full = F.when(F.col("_t") == F.last_day("_t"), F.trunc("_t", "MM")) \
                 .otherwise(F.add_months(F.trunc("_t", "MM"), -1))
    monthly = (rows.filter(is_active()).groupBy(*by, F.trunc("date", "MM").alias("month_start"))
                   .agg(as_double(money_sum(revenue_or_zero())).alias("mrr")))
    bounds = (monthly.groupBy(*by).agg(F.min("month_start").alias("lo"))
                     .join(clock, list(by))
                     .withColumn("hi", last_full if complete_only else F.trunc("_t", "MM"))
                     .filter(F.col("hi") >= F.col("lo")))
    spine = bounds.select(*by, F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    return spine.join(monthly, [*by, "month_start"], "left").fillna(0.0, ["mrr"])


def mrr_forecast(ledger: DataFrame, by: Sequence[str] = BY, horizon: int = 3, z: float = 1.96) -> DataFrame:
    """Linear-trend MRR forecast for the ``horizon`` months after the last
    complete month, with a ``z``-sigma prediction interval.

    Groups with a single month get a flat forecast and no interval.
    """
    series = monthly_mrr_series(ledger, by).withColumn("x", month_index("month_start").cast("double"))
    s = series.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("mrr").alias("sy"),
        F.sum(F.col("x") * F.col("mrr")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("mrr") * F.col("mrr")).alias("syy"), F.max("month_start").alias("last_month"))
    sxx_c = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")
    sxy_c = F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")
    syy_c = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    slope = F.when(sxx_c > 0, sxy_c / sxx_c).otherwise(F.lit(0.0))
    fit = (s.withColumn("slope", slope)
            .withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
            .withColumn("sse", F.greatest(F.lit(0.0), syy_c - F.col("slope") * sxy_c))
            .withColumn("sigma", F.when(F.col("n") > 2, F.sqrt(F.col("sse") / (F.col("n") - 2))))
            .withColumn("sxx_c", sxx_c).withColumn("x_bar", F.col("sx") / F.col("n")))
    out = fit.select(*by, "n", "slope", "intercept", "sigma", "sxx_c", "x_bar", "last_month",
                     F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    month = F.add_months("last_month", F.col("horizon"))
    x0 = month_index(month).cast("double")
    point = F.col("intercept") + F.col("slope") * x0
    spread = F.lit(z) * F.col("sigma") * F.sqrt(
        1 + 1 / F.col("n") + F.when(F.col("sxx_c") > 0, (x0 - F.col("x_bar")) ** 2 / F.col("sxx_c"))
        .otherwise(F.lit(0.0)))
    return out.select(*by, month.alias("month_start"), F.col("horizon").cast("int").alias("horizon"),
                      point.alias("forecast_mrr"), (point - spread).alias("lower"), (point + spread).alias("upper"),
                      F.col("n").alias("history_months"), "slope")
