"""Sales funnel and marketing spend metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import as_double, guarded_pct, money_sum
from ledgerlens.operators.ledger import BY, is_active, ledger_rows, revenue_or_zero

FUNNEL = ("lead", "mql", "sql", "closed_won")


def clean_stages(stages: DataFrame) -> DataFrame:
    """Stage rows with a time, stage names trimmed and lower-cased."""
    return (stages.filter(F.col("ts").isNotNull())
                  .withColumn("stage", F.lower(F.trim(F.col("stage")))))


def lead_funnel(stages: DataFrame, by: Sequence[str] = BY,
                funnel: Sequence[str] = FUNNEL) -> DataFrame:
    """Leads reaching each stage in order and the pass rate from the stage before.

    A stage counts at its earliest time at or after the previous stage's. All
    stage times of a lead come from windows over the same lead, so the rows are
    shuffled once; a lead with very many rows spills to disk.
    """
    lead = Window.partitionBy(*by, "lead_id")
    timed = clean_stages(stages).select(*by, "lead_id", "stage", "ts")
    for i, stage in enumerate(funnel):
        counts = F.col("stage") == stage
        if i:
            counts = counts & (F.col("ts") >= F.col(f"_t{i - 1}"))
        timed = timed.withColumn(f"_t{i}", F.min(F.when(counts, F.col("ts"))).over(lead))
    steps = range(len(funnel))
    leads = timed.groupBy(*by, "lead_id").agg(*[F.max(f"_t{i}").alias(f"_t{i}") for i in steps])
    counts = leads.groupBy(*by).agg(*[F.count(f"_t{i}").alias(f"_n{i}") for i in steps])
    entries = []
    for i, stage in enumerate(funnel):
        n = F.col(f"_n{i}")
        pct = F.lit(100.0) if i == 0 else guarded_pct(n, F.col(f"_n{i - 1}"))
        entries.append(F.struct(F.lit(stage).alias("stage"), F.lit(i + 1).alias("stage_order"),
                                n.cast("bigint").alias("reached"), pct.alias("pct_of_previous")))
    return counts.select(*by, F.inline(F.array(*entries)))


def _first_stage_month(stages: DataFrame, stage: str, by: Sequence[str]) -> DataFrame:
    return (clean_stages(stages).filter(F.col("stage") == stage)
            .groupBy(*by, "lead_id").agg(F.min("ts").alias("_first"))
            .select(*by, "lead_id", F.trunc(F.to_date("_first"), "MM").alias("month_start")))


def lead_velocity(stages: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """New leads per month (every month between a group's first and last) and
    the growth over the previous month; null for the first month or after 0."""
    created = (_first_stage_month(stages, "lead", by)
               .groupBy(*by, "month_start").agg(F.count(F.lit(1)).alias("new_leads")))
    bounds = created.groupBy(*by).agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    spine = bounds.select(*by, F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH")))
                          .alias("month_start"))
    filled = spine.join(created, [*by, "month_start"], "left").fillna(0, ["new_leads"])
    prev = F.lag("new_leads").over(Window.partitionBy(*by).orderBy("month_start"))
    growth = F.when(prev > 0, F.lit(100.0) * (F.col("new_leads") - prev) / prev)
    return filled.select(*by, "month_start", F.col("new_leads").cast("bigint").alias("new_leads"),
                         growth.alias("growth_pct"))


def first_payers(ledger: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Each paying customer's first paying month and the acquisition channel of
    that first paid row (earliest date, then smallest row_id)."""
    paid = ledger_rows(ledger).filter(is_active() & (F.col("revenue") > 0))
    first = paid.groupBy(*by, "user_id").agg(
        F.min_by(F.struct("date", "acquisition_channel"), F.struct("date", "row_id")).alias("_f"))
    return first.select(*by, "user_id", F.trunc("_f.date", "MM").alias("month_start"),
                        F.col("_f.acquisition_channel").alias("channel"))


def _spend(spend: DataFrame, by: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    return (spend.filter(F.col("amount").isNotNull())
                 .groupBy(*by, *extra, F.trunc("day", "MM").alias("month_start"))
                 .agg(as_double(F.sum("amount")).alias("spend")))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, as_double(num) / as_double(den))


def channel_acquisition_cost(spend: DataFrame, ledger: DataFrame,
                             by: Sequence[str] = BY) -> DataFrame:
    """Ad spend, new paying customers and spend per new payer by channel and month."""
    payers = (first_payers(ledger, by).groupBy(*by, "channel", "month_start")
              .agg(F.count(F.lit(1)).alias("new_payers")))
    keys = [*by, "channel", "month_start"]
    s = _spend(spend, by, ["channel"]).alias("s")
    p = payers.alias("p")
    cond = [F.col(f"s.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys]
    j = s.join(p, cond, "full")
    out = j.select(*[F.coalesce(F.col(f"s.{k}"), F.col(f"p.{k}")).alias(k) for k in keys],
                   F.coalesce(F.col("s.spend"), F.lit(0.0)).alias("spend"),
                   F.coalesce(F.col("p.new_payers"), F.lit(0)).cast("bigint").alias("new_payers"))
    return out.withColumn("cac", _ratio(F.col("spend"), F.col("new_payers")))


def marketing_efficiency(spend: DataFrame, stages: DataFrame, ledger: DataFrame,
                         by: Sequence[str] = BY) -> DataFrame:
    """Per group and month: spend per new lead, per won lead and per new payer
    (CAC), ROI of new payers' first-month revenue, and CAC payback in months."""
    keys = [*by, "month_start"]
    leads = _first_stage_month(stages, "lead", by).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("new_leads"))
    won = _first_stage_month(stages, "closed_won", by).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("won_leads"))
    active = ledger_rows(ledger).filter(is_active())
    user_month = active.groupBy(*by, "user_id", F.trunc("date", "MM").alias("month_start")).agg(
        money_sum(revenue_or_zero()).alias("rev"))
    firsts = first_payers(ledger, by).select(*by, "user_id", "month_start")
    payers = (firsts.join(user_month, [*by, "user_id", "month_start"], "left")
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("new_payers"),
                                  as_double(money_sum("rev")).alias("new_payer_revenue")))
    monthly = user_month.groupBy(*keys).agg(as_double(F.sum("rev")).alias("_rev"),
                                            F.count(F.lit(1)).alias("_users"))
    j = (_spend(spend, by).join(leads, keys, "full").join(won, keys, "full")
         .join(payers, keys, "full").join(monthly, keys, "left"))
    j = j.fillna(0, ["new_leads", "won_leads", "new_payers"]).fillna(0.0, ["spend", "new_payer_revenue"])
    arpu = _ratio(F.col("_rev"), F.col("_users"))
    cac = _ratio(F.col("spend"), F.col("new_payers"))
    return j.select(*keys, "spend", F.col("new_leads").cast("bigint").alias("new_leads"),
                    F.col("won_leads").cast("bigint").alias("won_leads"),
                    F.col("new_payers").cast("bigint").alias("new_payers"), "new_payer_revenue",
                    _ratio(F.col("spend"), F.col("new_leads")).alias("cost_per_lead"),
                    _ratio(F.col("spend"), F.col("won_leads")).alias("cost_per_won"),
                    cac.alias("cac"),
                    _ratio(F.lit(100.0) * (F.col("new_payer_revenue") - F.col("spend")),
                           F.col("spend")).alias("roi"),
                    _ratio(cac, arpu).alias("payback_months"))


def won_lead_revenue(stages: DataFrame, ledger: DataFrame, spend: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """What the customers of won leads paid since their win, against ad spend, per group and channel.

    A customer counts once, by the earliest win. Payments are summed per customer
    and day before they meet the wins. A null channel is a channel of its own.
    """
    keys = [*by, "user_id"]
    wins = (clean_stages(stages).filter((F.col("stage") == "closed_won") & F.col("user_id").isNotNull()).groupBy(*keys)
            .agg(F.min(F.struct("ts", F.col("channel").isNull().alias("unknown"), "channel")).alias("win"))
            .select(*keys, "win.channel", F.to_date("win.ts").alias("won_on")))
    paid = ledger_rows(ledger).filter(is_active()).groupBy(*keys, "date").agg(
        money_sum("revenue").alias("revenue"), F.max("revenue").alias("largest"))
    customers = wins.join(paid, keys, "left").groupBy(*keys, "channel").agg(
        money_sum("revenue", F.col("date") >= F.col("won_on")).alias("revenue"),
        F.coalesce(F.max(F.when(F.col("date") >= F.col("won_on"), F.col("largest") > 0)), F.lit(False)).alias("paying"))
    both = customers.select(*by, "channel", F.lit(1).alias("won"), "paying", "revenue").unionByName(
        spend.select(*by, "channel", F.col("amount").alias("spend")), allowMissingColumns=True)
    totals = both.groupBy(*by, "channel").agg(
        F.count("won").alias("won_customers"), F.count_if("paying").alias("paying_customers"),
        as_double(money_sum("revenue")).alias("revenue"), as_double(money_sum("spend")).alias("spend"))
    return totals.withColumn("roi", guarded_pct(F.col("revenue") - F.col("spend"), F.col("spend"), None))
