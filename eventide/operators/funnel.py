"""Funnels: how far users get through a series of steps."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators import ordered

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
# Events per block of the backward scans.
EVENTS_PER_BLOCK = 8192


def funnel(events: DataFrame, steps: Sequence[str], window_ms: int) -> DataFrame:
    """Users per day (days since 1970-01-01, UTC) and step: ``day``, ``step``, ``type``, ``users``, ``share``.

    ``events`` has user_id, timestamp_ms, event_id and type; rows without a user or a type
    do not count. A user reaches step k from a day if events of the types 1 to k follow
    each other, with any others between, the first on that day and the last at most
    ``window_ms`` later. Types ignore the case of A-Z and must differ.

    The chain that ends soonest takes the next event of each following type. So events
    are scanned from the last to the first, once for each step but the first, and
    carry when the rest of their chain ends. The scans work in blocks: a user with a
    large share of all events is spread over many tasks.
    """
    names = [s.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)) for s in steps]
    if not names or len(set(names)) < len(names):
        raise ValueError("a funnel needs steps of different types")
    lower = F.translate("type", string.ascii_uppercase, string.ascii_lowercase)
    step = F.array_position(F.array(*[F.lit(n) for n in names]), lower).cast("int")
    used = events.where("user_id is not null").select("user_id", "timestamp_ms", "event_id", step.alias("step")).where("step > 0")
    rows = ordered.running(used, ["user_id"], ["timestamp_ms", "event_id"], F.floor(F.col("timestamp_ms") / HOUR_MS), index="place")
    rows = rows.select("user_id", "timestamp_ms", "step", (-F.col("place")).alias("back"),
                       F.array().cast("array<bigint>").alias("ends"))
    for k in range(len(names), 1, -1):
        # When the chain from the next event of step k on reaches each of its steps.
        chain = F.when(F.col("step") == k, F.concat(F.array("timestamp_ms"), "ends"))
        rows = ordered.running(rows.withColumn("chain", chain), ["user_id"], ["back"],
                               F.floor(F.col("back") / EVENTS_PER_BLOCK), carries=["chain"])
        follows = F.when(F.col("step") == k - 1, F.col("carried_chain"))
        rows = rows.withColumn("ends", F.coalesce(follows, "ends")).drop("chain", "carried_chain")
    in_time = F.size(F.filter("ends", lambda end: end - F.col("timestamp_ms") <= window_ms))
    day = F.floor(F.col("timestamp_ms") / DAY_MS).alias("day")
    furthest = rows.where("step = 1").groupBy("user_id", day).agg(F.max(in_time + 1).alias("reached"))
    per_day = furthest.groupBy("day").agg(*[F.count_if(F.col("reached") >= k).alias(f"_{k}") for k in range(1, len(names) + 1)])
    counted = F.array(*[F.struct(F.lit(k).alias("step"), F.lit(name).alias("type"), F.col(f"_{k}").alias("users"))
                        for k, name in enumerate(steps, 1)])
    return per_day.select("day", F.col("_1").alias("all"), F.explode(counted).alias("s")).select(
        "day", "s.*", (F.col("s.users") / F.col("all")).alias("share"))
