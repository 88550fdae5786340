"""Chunk layouts and the range rules that keep events inside their chunk.

A run splits its inclusive time range ``[lo, hi]`` into ``n`` equal-width half-open
chunks: ``width = (hi - lo) / n`` in doubles, ``start_i = floor(lo + width * i)``, each
chunk ends where the next starts and the last ends at ``hi + 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import join_null_safe, running
from eventide.operators.sizing import broadcast_if_bounded, broadcast_if_small


def chunk_start(lo: Column, hi: Column, n: Column, i: Column) -> Column:
    width = (hi - lo).cast("double") / n.cast("double")
    return F.floor(lo.cast("double") + width * i.cast("double")).cast("long")


def chunk_end(lo: Column, hi: Column, n: Column, i: Column) -> Column:
    return F.when(i >= n - 1, hi + 1).otherwise(chunk_start(lo, hi, n, i + 1))


def chunk_layout(runs: DataFrame, lo: str = "range_lo", hi: str = "range_hi",
                 n: str = "chunk_count") -> DataFrame:
    """One row per run and chunk_id 0..n-1 with chunk_start_ts and chunk_end_ts.

    Generated from each run row by a distributed ``explode``; nothing is collected.
    """
    lo_c, hi_c, n_c = F.col(lo), F.col(hi), F.col(n)
    ids = F.when(n_c >= 1, F.sequence(F.lit(0), n_c - 1)).otherwise(F.array().cast("array<int>"))
    return (
        runs.withColumn("chunk_id", F.explode(ids))
        .withColumn("chunk_id", F.col("chunk_id").cast("int"))
        .withColumn("chunk_start_ts", chunk_start(lo_c, hi_c, n_c, F.col("chunk_id")))
        .withColumn("chunk_end_ts", chunk_end(lo_c, hi_c, n_c, F.col("chunk_id")))
    )


def chunk_of(ts: Column, lo: Column, hi: Column, n: Column) -> Column:
    """Chunk index of ``ts`` judged on the real bounds (null outside ``[lo, hi]``).

    The chunk is the last one whose start is at or below ``ts`` (when the width is
    below 1 some chunks are empty). Its index is estimated as
    ``ceil((ts + 1 - lo) / width) - 1`` and corrected by one against the bounds,
    because floating point can put the estimate one off at a boundary (1333 in
    (1000, 2000, 3) belongs to chunk 1). This needs no join with the layout.
    """
    width = (hi - lo).cast("double") / n.cast("double")
    est = (F.ceil((ts - lo + 1).cast("double") / width) - 1).cast("long")
    est = F.greatest(F.lit(0).cast("long"), F.least(est, (n - 1).cast("long")))
    idx = (
        F.when(chunk_start(lo, hi, n, est) > ts, est - 1)
        .when((est < n - 1) & (chunk_start(lo, hi, n, est + 1) <= ts), est + 1)
        .otherwise(est)
    )
    return F.when((ts >= lo) & (ts <= hi) & (n >= 1), idx.cast("int"))


def fixed_layout(spark, lo: int, hi: int, n: int) -> DataFrame:
    """The chunks of one explicit ``(lo, hi, n)`` layout."""
    runs = spark.createDataFrame([(lo, hi, n)], "range_lo long, range_hi long, chunk_count int")
    return chunk_layout(runs).select("chunk_id", "chunk_start_ts", "chunk_end_ts")


DAY_MS = 86_400_000


def assign_runs(events: DataFrame, runs: DataFrame, ts: str = "timestamp_ms") -> DataFrame:
    """Pair every event with each run whose inclusive range holds it, and label its chunk.

    A range join done as an equi-join on the UTC day: each run is expanded to the days
    its range covers (a small table), events join on their day, and the exact bounds
    are checked after. ``runs`` must be small enough to broadcast (checked by caller).
    """
    days = runs.withColumn(
        "_day", F.explode(F.sequence(F.floor(F.col("range_lo") / DAY_MS), F.floor(F.col("range_hi") / DAY_MS)))
    )
    ev = events.withColumn("_day", F.floor(F.col(ts) / DAY_MS))
    joined = ev.join(days, "_day").where(
        (F.col(ts) >= F.col("range_lo")) & (F.col(ts) <= F.col("range_hi"))
    )
    return joined.withColumn(
        "chunk_id", chunk_of(F.col(ts), F.col("range_lo"), F.col("range_hi"), F.col("chunk_count"))
    ).drop("_day")


def filter_range(events: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Keep ``start <= timestamp_ms < end``; without bounds each row's own chunk bounds.

    Adds range_start and range_end, the bounds used. ``between`` would be wrong here
    because it includes the end.
    """
    if (start is None) != (end is None):
        raise ValueError("give both start and end, or neither")
    if start is not None:
        lo, hi = F.lit(start).cast("long"), F.lit(end).cast("long")
    else:
        lo, hi = F.col("chunk_start_ts"), F.col("chunk_end_ts")
    ts = F.col("timestamp_ms")
    return (
        events.withColumn("range_start", lo).withColumn("range_end", hi)
        .where((ts >= F.col("range_start")) & (ts < F.col("range_end")))
    )


def clip_at_boundary(events: DataFrame, chunk_keys: DataFrame | None = None) -> DataFrame:
    """Take-while per chunk in fetch order ``(page_seq, pos)``.

    Rows at or above the chunk end are skipped; the first row below the chunk start and
    every later row of that chunk are discarded. Instead of a window over each chunk
    (one task per chunk), the first row below the start is found with a map-side
    combined aggregate and joined back, so a hot chunk spreads over many tasks.
    ``chunk_keys`` (the distinct (run_id, chunk_id) of the input pages, cheap to count)
    bounds the size of that per-chunk table before it is broadcast.
    """
    keys = ["run_id", "chunk_id"]
    ts = F.col("timestamp_ms")
    first_below = (
        events.where(ts < F.col("chunk_start_ts"))
        .groupBy(*keys)
        .agg(F.min(F.struct("page_seq", "pos")).alias("_stop"))
    )
    # One row per chunk: broadcast it so the events are not shuffled by chunk, where a
    # hot chunk would land in a single task.
    stops = (broadcast_if_small(first_below) if chunk_keys is None
             else broadcast_if_bounded(first_below, chunk_keys))
    joined = join_null_safe(events, stops, keys, "left")
    before_stop = F.col("_stop").isNull() | (F.struct("page_seq", "pos") < F.col("_stop"))
    # Rows before the stop are at or above the start by construction; requiring known
    # bounds keeps the result a subset of the plain range filter when a bound is missing.
    inside = (ts >= F.col("chunk_start_ts")) & (ts < F.col("chunk_end_ts"))
    return joined.where(before_stop & inside).drop("_stop")


def missing_ranges(layout: DataFrame, pages: DataFrame) -> DataFrame:
    """Time ranges of every chunk that paging never got a usable page for.

    ``layout`` has the chunks (run_id, chunk_id and bounds); ``pages`` has the pages' run_id,
    chunk_id, ``requested`` (the time the request asked to go on from; null for none known),
    ``at_end`` (it asked for the chunk's end), ``answers`` and ``next_ts`` (where an
    answering page says to go on). Every such time is a position in its chunk, and one that
    no page answered is still open. Open positions without an answered one between them
    form one range, from the answered position below (or the chunk's start) up to the
    highest of them. Copies of pages change nothing.
    """
    bounds = broadcast_if_small(layout.select("run_id", "chunk_id", "chunk_start_ts", "chunk_end_ts"))
    end = F.col("chunk_end_ts")
    asked = pages.join(bounds, ["run_id", "chunk_id"]).select("run_id", "chunk_id", "chunk_start_ts", end, F.explode(F.array(
        F.struct(F.when(F.col("at_end"), end).otherwise(F.col("requested")).alias("ts"), F.col("answers").alias("answered")),
        F.struct(F.col("next_ts").alias("ts"), F.lit(False).alias("answered")))).alias("p"))
    ends = layout.select("run_id", "chunk_id", "chunk_start_ts", end, F.struct(end.alias("ts"), F.lit(False).alias("answered")).alias("p"))
    positions = asked.unionByName(ends).where("p.ts is not null").withColumn("ts", F.least("p.ts", end)).where("ts > chunk_start_ts")
    keys = ["run_id", "chunk_id", "chunk_start_ts"]
    settled = positions.groupBy(*keys, "ts").agg(F.bool_or("p.answered").alias("answered")).withColumn(
        "done", F.when(F.col("answered"), F.col("ts")))
    placed = running(settled, keys, ["ts"], F.floor(F.col("ts") / DAY_MS), carries=["done"])
    open_ = placed.where("not answered").groupBy(*keys, "carried_done").agg(F.max("ts").alias("range_end"))
    return open_.select("run_id", "chunk_id", F.coalesce("carried_done", "chunk_start_ts").alias("range_start"), "range_end")
