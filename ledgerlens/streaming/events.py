"""Product-usage metrics from the app-event stream, on Spark's own stream state.

An event is accepted when it has a user and arrives at most two days after it
happened; duplicate deliveries (same ``event_id``) count once. The watermark
follows the latest event time by a little more than that, so it never passes an
accepted event. Days and sessions are written once, when the watermark has
passed them; only open ones are kept as state, however long the stream runs.

A stream that ends leaves its last days and sessions open. A replay of a complete
source is closed by one event of a much later time: it moves the watermark, and
its own day stays open.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BY = ("tenant_id",)
LATE_LIMIT = "2 days"
#: How far the watermark stays behind. The day beyond the limit is for servers that deliver slightly out of order.
WATERMARK_DELAY = "3 days"
SESSION_GAP = "30 minutes"


def accepted_events(events: DataFrame, late_limit: str = LATE_LIMIT) -> DataFrame:
    return events.filter(F.col("user_id").isNotNull()
                         & (F.col("received_at") <= F.col("ts") + F.expr(f"INTERVAL {late_limit}")))


def accepted_once(events: DataFrame) -> DataFrame:
    """Accepted events of a stream, each ``event_id`` once."""
    return accepted_events(events.withWatermark("ts", WATERMARK_DELAY)).dropDuplicatesWithinWatermark(["event_id"])


def daily_active_users(events: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Distinct users and events per group and UTC day, each day once it is final.

    Users are grouped by day first and then counted, so no task holds the user
    set of a large tenant.
    """
    users = accepted_once(events).groupBy(*by, "user_id", F.window("ts", "1 day").alias("day")).agg(F.count("*").alias("events"))
    days = users.groupBy(*by, F.window("day", "1 day").alias("day")).agg(F.count("*").alias("dau"), F.sum("events").alias("events"))
    return days.select(*by, F.to_date("day.start").alias("day"), "dau", "events")


def user_sessions(events: DataFrame, by: Sequence[str] = BY, gap: str = SESSION_GAP) -> DataFrame:
    """Sessions of each user, each once no accepted event can extend it: events no further apart than ``gap``."""
    sessions = accepted_once(events).groupBy(*by, "user_id", F.session_window("ts", gap).alias("session")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("n_events"))
    return sessions.drop("session")


def append_available(rows: DataFrame, path: str, checkpoint: str) -> None:
    """Append a stream's finished rows to the table at ``path`` until nothing new is available.

    Restarted with the same checkpoint, it goes on after the last finished batch;
    a batch that a stop cut off is written again in full and counts once.
    """
    query = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).trigger(
        availableNow=True).format("parquet").start(path)
    query.awaitTermination()


def run_available(source: DataFrame, sink, checkpoint: str) -> None:
    """Run a stream over everything available now, batch by batch, then stop.
    Restarting with the same checkpoint resumes after the last committed batch."""
    query = (source.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())
    query.awaitTermination()
