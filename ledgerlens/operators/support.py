"""Customer voice and support load: survey scores, response times, backlog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BY = ("tenant_id",)


def valid_nps() -> Column:
    return F.col("nps_score").between(0, 10)


def _nps_parts(score: str = "nps_score") -> dict[str, Column]:
    s = F.col(score)
    return {"_n": F.count_if(s.between(0, 10)), "_pro": F.count_if(s.between(9, 10)),
            "_det": F.count_if(s.between(0, 6))}


def _nps_value() -> Column:
    return F.when(F.col("_n") > 0, F.lit(100.0) * (F.col("_pro") - F.col("_det")) / F.col("_n"))


def survey_scores(answers: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """NPS (promoters 9-10 minus detractors 0-6) and mean CSAT (1-5) per group;
    out-of-range and missing scores are ignored."""
    csat_ok = F.col("csat_score").between(1, 5)
    s = answers.groupBy(*by).agg(
        *[c.alias(n) for n, c in _nps_parts().items()],
        F.count_if(csat_ok).alias("csat_responses"),
        F.avg(F.when(csat_ok, F.col("csat_score"))).alias("csat"))
    return s.select(*by, F.col("_n").cast("bigint").alias("nps_responses"), _nps_value().alias("nps"),
                    F.col("csat_responses").cast("bigint").alias("csat_responses"), "csat")


def _hours(later: str, earlier: str) -> Column:
    return (F.col(later).cast("double") - F.col(earlier).cast("double")) / 3600.0


def support_response_times(tickets: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Mean hours to first response and to resolution; open tickets and times
    before opening are skipped."""
    responded = F.col("first_response_at") >= F.col("opened_at")
    resolved = F.col("resolved_at") >= F.col("opened_at")
    return tickets.groupBy(*by).agg(
        F.count_if(responded).alias("responded_tickets"),
        F.avg(F.when(responded, _hours("first_response_at", "opened_at"))).alias("average_response_time"),
        F.count_if(resolved).alias("resolved_tickets"),
        F.avg(F.when(resolved, _hours("resolved_at", "opened_at"))).alias("average_resolution_time"))


def _week(c: str) -> Column:
    return F.to_date(F.date_trunc("week", F.col(c)))


def support_backlog_weekly(tickets: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Tickets opened, resolved and still open at the end of each Monday week.

    A ticket adds +1 to the backlog from its opening week and -1 from the week it
    is resolved (never before it opened); a running sum over each group's week
    spine gives the backlog.
    """
    t = tickets.select(*by, "opened_at", "resolved_at")
    closed_at = F.greatest("opened_at", "resolved_at")
    events = (t.select(*by, _week("opened_at").alias("week_start"), F.lit(1).alias("opened"),
                       F.lit(0).alias("resolved"), F.lit(1).alias("delta"))
              .unionByName(t.filter(F.col("resolved_at").isNotNull())
                           .select(*by, _week("resolved_at").alias("week_start"), F.lit(0).alias("opened"),
                                   F.lit(1).alias("resolved"), F.lit(0).alias("delta")))
              .unionByName(t.filter(F.col("resolved_at").isNotNull())
                           .select(*by, F.to_date(F.date_trunc("week", closed_at)).alias("week_start"),
                                   F.lit(0).alias("opened"), F.lit(0).alias("resolved"),
                                   F.lit(-1).alias("delta"))))
    weekly = events.groupBy(*by, "week_start").agg(F.sum("opened").alias("opened"),
                                                  F.sum("resolved").alias("resolved"),
                                                  F.sum("delta").alias("delta"))
    bounds = t.groupBy(*by).agg(
        _week_of(F.min("opened_at")).alias("lo"),
        _week_of(F.greatest(F.max("opened_at"), F.coalesce(F.max("resolved_at"), F.max("opened_at"))))
        .alias("hi"))
    spine = bounds.select(*by, F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    filled = spine.join(weekly, [*by, "week_start"], "left").fillna(0, ["opened", "resolved", "delta"])
    run = F.sum("delta").over(Window.partitionBy(*by).orderBy("week_start")
                              .rowsBetween(Window.unboundedPreceding, 0))
    return filled.select(*by, "week_start", F.col("opened").cast("bigint").alias("opened"),
                         F.col("resolved").cast("bigint").alias("resolved"),
                         run.cast("bigint").alias("backlog"))


def _week_of(c: Column) -> Column:
    return F.to_date(F.date_trunc("week", c))


def nps_by_plan(answers: DataFrame, ledger: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """NPS per group and the customer's latest plan (plan of their newest ledger
    row that names one; null when none)."""
    plans = (ledger.filter(F.col("plan_type").isNotNull() & F.col("user_id").isNotNull())
                   .groupBy(*by, "user_id").agg(F.max_by("plan_type", "row_id").alias("plan_type")))
    a = answers.filter(F.col("user_id").isNotNull() & valid_nps())
    s = (a.join(plans, [*by, "user_id"], "left")
          .groupBy(*by, "plan_type").agg(*[c.alias(n) for n, c in _nps_parts().items()]))
    return s.select(*by, "plan_type", F.col("_n").cast("bigint").alias("responses"),
                    _nps_value().alias("nps"))
