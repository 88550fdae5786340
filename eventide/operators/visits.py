"""Visits: a user's events without a long gap between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def visits(events: DataFrame, gap_ms: int) -> DataFrame:
    """One row per visit of ``events`` (user_id, timestamp_ms, event_id, path).

    A visit goes on while the next event is at most ``gap_ms`` later; equal times are ordered
    by event_id. Events within one stretch of ``gap_ms`` belong together in any case, so
    each stretch of a user is first reduced to one row by an aggregate. Only these rows are
    put in order per user, and their number is bounded by time, not by events.
    """
    event = F.struct("timestamp_ms", "event_id", "path")
    stretch = F.floor(F.col("timestamp_ms") / max(1, gap_ms)).alias("stretch")
    reduced = events.groupBy("user_id", stretch).agg(
        F.min(event).alias("first"), F.max(event).alias("last"), F.count(F.lit(1)).alias("events"))
    in_time = Window.partitionBy("user_id").orderBy("stretch")
    waited = F.col("first.timestamp_ms") - F.lag("last.timestamp_ms").over(in_time)
    begins = reduced.withColumn("begins", F.coalesce(waited > gap_ms, F.lit(True)).cast("int"))
    numbered = begins.withColumn("visit", F.sum("begins").over(in_time))
    whole = numbered.groupBy("user_id", "visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"))
    return whole.select(
        "user_id", F.col("first.timestamp_ms").alias("started_ts"), F.col("last.timestamp_ms").alias("ended_ts"), "events",
        F.col("first.path").alias("entry_path"), F.col("last.path").alias("exit_path"))
