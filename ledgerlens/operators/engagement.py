"""Product-usage metrics measured from app events.

Events may be delivered twice (same ``event_id``); every operator counts an
event once. Per-customer windows never run over a customer's whole event
history: sessions are first built inside (customer, day) buckets and then merged
across bucket edges, so a customer producing a large share of all events is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import guarded_pct

BY = ("tenant_id",)
SESSION_GAP_SECONDS = 30 * 60


def known_user_events(events: DataFrame) -> DataFrame:
    """Events of identified users, each event once."""
    return events.filter(F.col("user_id").isNotNull()).dropDuplicates(["event_id"])


def event_type_is(name: str) -> Column:
    return F.lower(F.col("event_type")) == name


def active_user_counts(events: DataFrame, by: Sequence[str] = BY,
                       spans: Sequence[int] = (7, 30)) -> DataFrame:
    """Daily, weekly and monthly active users and stickiness per group and day.

    A user active on day d covers the trailing windows of days d .. d+k-1. Each
    user-day adds +1 at d and -1 where its coverage ends (cut at the user's next
    active day so spans never overlap); a running sum over a per-group day spine
    then gives the distinct users of every trailing window.
    """
    days = (events.filter(F.col("user_id").isNotNull())
                  .select(*by, "user_id", F.to_date("ts").alias("day")).distinct())
    nxt = F.lead("day").over(Window.partitionBy(*by, "user_id").orderBy("day"))
    days = days.withColumn("_next", nxt)
    parts = [days.select(*by, "day", F.lit(1).alias("dau"),
                         *[F.lit(1).alias(f"d{k}") for k in spans])]
    for k in spans:
        end = F.date_add("day", k)
        end = F.when(F.col("_next").isNotNull() & (F.col("_next") < end), F.col("_next")).otherwise(end)
        parts.append(days.select(*by, end.alias("day"), F.lit(0).alias("dau"),
                                 *[F.lit(-1 if j == k else 0).alias(f"d{j}") for j in spans]))
    deltas = parts[0]
    for p in parts[1:]:
        deltas = deltas.unionByName(p)
    per_day = deltas.groupBy(*by, "day").agg(F.sum("dau").alias("dau"),
                                            *[F.sum(f"d{k}").alias(f"d{k}") for k in spans])
    bounds = days.groupBy(*by).agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    spine = bounds.select(*by, F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = spine.join(per_day, [*by, "day"], "left").fillna(0, ["dau", *[f"d{k}" for k in spans]])
    run = Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cols = [F.sum(f"d{k}").over(run).cast("bigint").alias(f"active_{k}d") for k in spans]
    return filled.select(*by, "day", F.col("dau").cast("bigint").alias("dau"), *cols)


def daily_active_users(events: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    counts = active_user_counts(events, by, (7, 30))
    return counts.select(*by, "day", "dau", F.col("active_7d").alias("wau"),
                         F.col("active_30d").alias("mau"),
                         guarded_pct(F.col("dau"), F.col("active_30d")).alias("stickiness"))


def user_sessions(events: DataFrame, by: Sequence[str] = BY,
                  gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions: a new one starts after more than ``gap_seconds`` of silence.

    Step 1 splits each customer's events inside UTC-day buckets; step 2 merges
    bucket sessions whose gap to the previous one is within the limit. Step 2
    runs over session summaries, far fewer than events.
    """
    ev = known_user_events(events).select(*by, "user_id", "event_id", "ts",
                                          F.to_date("ts").alias("_bucket"))
    secs = F.col("ts").cast("double")
    w1 = Window.partitionBy(*by, "user_id", "_bucket").orderBy("ts", "event_id")
    gap = secs - F.lag(secs).over(w1)
    starts = F.when(gap.isNull() | (gap > gap_seconds), 1).otherwise(0)
    local = (ev.withColumn("_start", starts)
               .withColumn("_local", F.sum("_start").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy(*by, "user_id", "_bucket", "_local")
               .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                    F.count(F.lit(1)).alias("n_events")))
    w2 = Window.partitionBy(*by, "user_id").orderBy("session_start")
    gap2 = F.col("session_start").cast("double") - F.lag(F.col("session_end").cast("double")).over(w2)
    merged = (local.withColumn("_start", F.when(gap2.isNull() | (gap2 > gap_seconds), 1).otherwise(0))
                   .withColumn("_sid", F.sum("_start").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
                   .groupBy(*by, "user_id", "_sid")
                   .agg(F.min("session_start").alias("session_start"),
                        F.max("session_end").alias("session_end"),
                        F.sum("n_events").alias("n_events")))
    minutes = (F.col("session_end").cast("double") - F.col("session_start").cast("double")) / 60.0
    return merged.select(*by, "user_id", "session_start", "session_end",
                         F.col("n_events").cast("bigint").alias("n_events"),
                         minutes.alias("duration_minutes"))


def session_metrics(sessions: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Sessions per user, mean session minutes and bounce rate per group."""
    s = sessions.groupBy(*by).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("users"),
        F.avg("duration_minutes").alias("average_session_duration"),
        F.count_if(F.col("n_events") == 1).alias("_bounces"))
    return s.select(*by, "sessions", "users",
                    (F.col("sessions") / F.col("users")).alias("sessions_per_user"),
                    "average_session_duration",
                    guarded_pct(F.col("_bounces"), F.col("sessions")).alias("bounce_rate"))


def feature_adoption(events: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Percent of each group's users who used each feature."""
    ev = events.filter(F.col("user_id").isNotNull())
    base = ev.groupBy(*by).agg(F.count_distinct("user_id").alias("users"))
    adopters = (ev.filter(event_type_is("feature_use") & F.col("feature").isNotNull())
                  .groupBy(*by, "feature").agg(F.count_distinct("user_id").alias("adopters")))
    return (adopters.join(base, list(by))
                    .select(*by, "feature", "adopters", "users",
                            guarded_pct(F.col("adopters"), F.col("users")).alias("adoption_rate")))


def time_to_value(events: DataFrame, by: Sequence[str] = BY, start: str = "signup",
                  value: str = "purchase") -> DataFrame:
    """Users reaching the first ``value`` event at or after their first ``start``
    event, and the mean days it took.

    Day buckets bound every window: inside a day the first value event after
    the day's first start is found; across days only day summaries are compared.
    """
    ev = (events.filter(F.col("user_id").isNotNull()
                        & (event_type_is(start) | event_type_is(value)))
                .select(*by, "user_id", "ts", F.lower("event_type").alias("_t"),
                        F.to_date("ts").alias("_day")))
    day_w = Window.partitionBy(*by, "user_id", "_day")
    day_start = F.min(F.when(F.col("_t") == start, F.col("ts"))).over(day_w)
    days = (ev.withColumn("_day_start", day_start)
              .groupBy(*by, "user_id", "_day")
              .agg(F.first("_day_start").alias("day_start"),
                   F.min(F.when(F.col("_t") == value, F.col("ts"))).alias("day_value"),
                   F.min(F.when((F.col("_t") == value) & (F.col("ts") >= F.col("_day_start")),
                                F.col("ts"))).alias("day_value_after_start")))
    s = F.min("day_start").over(Window.partitionBy(*by, "user_id"))
    s_day = F.to_date("s")
    v = F.min(F.when(F.col("_day") == s_day, F.col("day_value_after_start"))
               .when(F.col("_day") > s_day, F.col("day_value")))
    per_user = (days.withColumn("s", s).filter(F.col("s").isNotNull())
                    .groupBy(*by, "user_id").agg(F.first("s").alias("s"), v.alias("v")))
    days_to = (F.col("v").cast("double") - F.col("s").cast("double")) / 86400.0
    return per_user.groupBy(*by).agg(F.count(F.lit(1)).alias("users_started"),
                                     F.count("v").alias("users_reached"),
                                     F.avg(days_to).alias("mean_days_to_value"))


def approx_monthly_active_users(events: DataFrame, by: Sequence[str] = BY,
                                rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct users per group and month, plus exact event rows."""
    ev = events.filter(F.col("user_id").isNotNull())
    return (ev.groupBy(*by, F.trunc(F.to_date("ts"), "MM").alias("month_start"))
              .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"),
                   F.count(F.lit(1)).alias("events_total")))
