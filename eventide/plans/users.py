"""Reports on what users do, over the raw payloads of the event store.

One user may hold a large share of all events, so no report sorts or gathers a user's
events in one task: events are first reduced within short stretches of time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide import session
from eventide.functions import json as J
from eventide.operators import ordered
from eventide.operators.funnel import funnel
from eventide.operators.visits import visits
from eventide.sources import landed

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
# 0001-01-01 and 9999-12-31 as days since 1970-01-01.
FIRST_DAY, LAST_DAY = -719162, 2932896


def _events(spark: SparkSession, tables_dir: str, **fields: str) -> DataFrame:
    """event_id, timestamp_ms, user_id and the payload's text at each of ``fields``."""
    session.prepare(spark)
    doc = F.col("_doc")
    rows = landed.event_store(spark, tables_dir).withColumn("_doc", J.parse("payload"))
    return rows.select("event_id", "timestamp_ms", J.string_at(doc, "$.userId").alias("user_id"),
                       *[J.string_at(doc, path).alias(name) for name, path in fields.items()],
                       J.number_value(J.field(doc, "$.props.amount")).alias("amount"))


def user_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits: a user's stored events without more than ``gap_minutes`` between them."""
    events = _events(spark, tables_dir, path="$.props.path").where("user_id is not null")
    return visits(events, gap_minutes * 60_000).select(
        "user_id", "started_ts", "ended_ts", "events", "entry_path", "exit_path")


def weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week of users' first events (from Monday, UTC): how many come back how many weeks later."""
    day = F.floor(F.col("timestamp_ms") / DAY_MS)
    # 1970-01-05 was a Monday.
    monday = (day - F.pmod(day - 4, F.lit(7))).cast("int")
    events = _events(spark, tables_dir).where("user_id is not null").where(day.between(FIRST_DAY, LAST_DAY))
    # A user's weeks are few, however many events there are.
    weeks = events.select("user_id", monday.alias("week")).groupBy("user_id").agg(F.collect_set("week").alias("weeks"))
    first = F.array_min("weeks")
    seen = weeks.select(first.alias("cohort"), F.explode(F.transform("weeks", lambda w: ((w - first) / 7).cast("int"))).alias("weeks_after"))
    counted = seen.groupBy("cohort", "weeks_after").agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("weeks_after") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return counted.withColumn("cohort_users", size).select(
        F.date_from_unix_date("cohort").alias("cohort_week"), "weeks_after", "users", "cohort_users",
        (F.col("users") / F.col("cohort_users")).alias("share"))


def conversion_funnel(spark: SparkSession, tables_dir: str, steps: Sequence[str] = ("page_view", "add_to_cart", "purchase"),
                      window_days: int = 7) -> DataFrame:
    """Per day of entry: how many users go through ``steps`` in order within ``window_days``."""
    day = F.floor(F.col("timestamp_ms") / DAY_MS)
    events = _events(spark, tables_dir, type="$.type").where(day.between(FIRST_DAY, LAST_DAY))
    return funnel(events, steps, window_days * DAY_MS).withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))


def revenue_by_search(spark: SparkSession, tables_dir: str, window_hours: int = 24) -> DataFrame:
    """Purchases and revenue per search phrase and currency.

    A purchase counts for the buyer's last search before it, if that is at most
    ``window_hours`` earlier; others have a null phrase.
    """
    events = _events(spark, tables_dir, type="$.type", query="$.props.query", currency="$.props.currency")
    kind = F.lower("type")
    known = events.withColumn("kind", kind).where(kind.isin("search", "purchase"))
    search = F.when(F.col("kind") == "search", F.struct("timestamp_ms", "query"))
    placed = ordered.running(known.where("user_id is not null").withColumn("search", search), ["user_id"], ["timestamp_ms", "event_id"],
                             F.floor(F.col("timestamp_ms") / HOUR_MS), carries=["search"])
    recent = F.col("timestamp_ms") - F.col("carried_search.timestamp_ms") <= window_hours * HOUR_MS
    bought = placed.withColumn("phrase", F.when(recent, F.col("carried_search.query")))
    columns = ["phrase", "currency", "user_id", "amount"]
    unnamed = known.where("user_id is null").withColumn("phrase", F.lit(None).cast("string"))
    both = bought.where("kind = 'purchase'").select(columns).unionByName(unnamed.where("kind = 'purchase'").select(columns))
    return both.groupBy("phrase", "currency").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_id").alias("buyers"), F.sum("amount").alias("revenue"))
