"""Reports over the event store and its raw payloads."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import session
from eventide.functions import json as J
from eventide.functions import tokens as T
from eventide.functions.timestamps import normalize_timestamp, timestamp_encoding
from eventide.operators import chunks as C
from eventide.operators import ordered
from eventide.operators import progress as G
from eventide.operators.sizing import broadcast_if_small
from eventide.sources import landed

# Plausible event times of the store (2025-12-25T22:00Z to 2026-02-01T00:53:20Z).
PLAUSIBLE_LO = 1766700000000
PLAUSIBLE_HI = 1769900000000
DEFAULT_TARGET = 3_000_000
DAY_MS = 86_400_000


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return landed.event_store(spark, tables_dir)


def utc_day(ms) -> F.Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone.

    Null for times outside the years 1 to 9999, which a calendar date cannot carry."""
    day = F.floor(ms / DAY_MS).try_cast("int")
    return F.when(day.between(-719162, 2932896), F.date_from_unix_date(day))


def _doc(df: DataFrame) -> DataFrame:
    return df.withColumn("_doc", J.parse("payload"))


def with_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payload's main fields as typed columns next to the event id."""
    doc = F.col("_doc")
    out = _doc(_store(spark, tables_dir)).select(
        "event_id",
        J.string_at(doc, "$.id").alias("payload_id"),
        J.string_at(doc, "$.type").alias("type"),
        J.string_at(doc, "$.userId").alias("user_id"),
        J.string_at(doc, "$.sessionId").alias("session_id"),
        J.string_at(doc, "$.props.path").alias("path"),
        J.string_at(doc, "$.props.country").alias("country"),
        J.number_value(J.field(doc, "$.props.amount")).alias("amount"),
    )
    matches = F.coalesce(F.col("payload_id") == F.col("event_id"), F.lit(False))
    return out.withColumn("id_matches", matches).select(
        "event_id", "payload_id", "id_matches", "type", "user_id", "session_id", "path",
        "country", "amount",
    )


def event_type_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events and distinct users per UTC day and exact event type."""
    doc = F.col("_doc")
    rows = _doc(_store(spark, tables_dir)).select(
        utc_day(F.col("timestamp_ms")).alias("day"),
        J.string_at(doc, "$.type").alias("type"),
        J.string_at(doc, "$.userId").alias("_user"),
    )
    return rows.groupBy("day", "type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("_user").alias("users")
    )


def user_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events and distinct types per user and UTC day.

    One user holds a large share of the rows; grouping is an aggregate with partial
    aggregation per map task, and the distinct types are counted through a first
    (user, day, type) aggregate, so the hot user never lands in one task as raw rows.
    """
    doc = F.col("_doc")
    rows = _doc(_store(spark, tables_dir)).select(
        J.string_at(doc, "$.userId").alias("user_id"),
        utc_day(F.col("timestamp_ms")).alias("day"),
        J.string_at(doc, "$.type").alias("_type"),
    )
    per_type = rows.groupBy("user_id", "day", "_type").agg(F.count(F.lit(1)).alias("_n"))
    return per_type.groupBy("user_id", "day").agg(
        F.sum("_n").alias("events"), F.count("_type").alias("types")
    )


def top_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with most stored events and their share of all stored rows."""
    store = _store(spark, tables_dir)
    total = store.select(F.count(F.lit(1))).scalar()
    users = _doc(store).select(J.string_at(F.col("_doc"), "$.userId").alias("user_id")).where(
        F.col("user_id").isNotNull()
    )
    counts = users.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(k)
    # The top-k rows are few; ranking them needs no distributed window.
    from pyspark.sql import Window

    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("user_id").asc()))
    )
    return ranked.select(
        F.col("rank").cast("int"), "user_id", "events",
        (F.col("events") / total).cast("double").alias("share"),
    )


def throughput_ema_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event type: stored inserts per second, minute by minute, smoothed with alpha 0.2.

    Rows with an insert time are counted per exact payload type (null when not a JSON
    string) and UTC minute of ``ingested_at``; each minute with inserts is a sample at
    the minute's end. As for a run's commits, the rate is the inserts since the type's
    previous sample over the seconds between them (from the type's first minute for the
    first sample), so idle minutes lower the next rate, and the smoothed rate follows
    ``ema += 0.2 * (rate - ema)`` seeded by the first rate. Rows are aggregated to
    minutes first, so a type that holds most rows is combined map-side.
    """
    doc = F.col("_doc")
    rows = _doc(_store(spark, tables_dir).where(F.col("ingested_at").isNotNull())).select(
        J.string_at(doc, "$.type").alias("type"),
        F.date_trunc("minute", F.col("ingested_at")).alias("minute"),
    )
    per_minute = rows.groupBy("type", "minute").agg(F.count(F.lit(1)).alias("inserted"))
    starts = per_minute.groupBy("type").agg(F.min("minute").alias("started_at"))
    samples = ordered.join_null_safe(per_minute, starts, ["type"]).select(
        "type", "minute", "inserted", "started_at",
        (F.col("minute") + F.expr("INTERVAL 1 MINUTE")).alias("committed_at"),
        F.unix_seconds(F.col("minute")).alias("batch_id"),
    )
    return G.throughput_ema(samples, ["type"]).select(
        "type", "minute", F.col("inserted").alias("events"), "total_inserted", "rate", "ema"
    )


def payload_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per top-level payload key and JSON type: a schema drift report."""
    store = _doc(_store(spark, tables_dir))
    fields = F.try_variant_get(F.col("_doc"), "$", "map<string,variant>")
    pairs = store.select(F.explode(fields).alias("key", "value"))
    return pairs.groupBy("key", J.json_type(F.col("value")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def timestamp_encoding_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How stored events encoded their raw timestamp."""
    store = _doc(_store(spark, tables_dir))
    kind = timestamp_encoding(J.field(F.col("_doc"), "$.timestamp"))
    return store.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("events"))


def _lag_seconds() -> F.Column:
    # Null where the difference does not fit, for times far outside any calendar.
    event = F.try_multiply("timestamp_ms", F.lit(1000).cast("long"))
    return F.try_subtract(F.unix_micros("ingested_at"), event).cast("double") / 1e6


def ingest_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of event time: minimum, mean and maximum seconds until stored."""
    rows = _store(spark, tables_dir).select(
        utc_day(F.col("timestamp_ms")).alias("day"), _lag_seconds().alias("lag")
    )
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"), F.min("lag").alias("min_lag"),
        F.avg("lag").alias("avg_lag"), F.max("lag").alias("max_lag"),
    )


def ingest_lag_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: approximate 50th, 90th and 99th percentile of storage lag.

    ``percentile_approx`` keeps a bounded sketch per group (accuracy 10000 gives a rank
    error below 1/10000 of the group), merged across map tasks.
    """
    rows = _store(spark, tables_dir).select(
        utc_day(F.col("timestamp_ms")).alias("day"), _lag_seconds().alias("lag")
    )
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], 10000)
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("events"), q.alias("_q")).select(
        "day", "events", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def store_integrity_check(spark: SparkSession, tables_dir: str, lo: int = PLAUSIBLE_LO,
                          hi: int = PLAUSIBLE_HI) -> DataFrame:
    """One summary row checking stored ids and times against their own payloads."""
    store = _doc(_store(spark, tables_dir))
    doc = F.col("_doc")
    # A parsed payload whose text starts with "{" is an object; no schema walk needed.
    is_object = doc.isNotNull() & F.col("payload").rlike(r"^\s*\{")
    pid = J.string_at(doc, "$.id")
    norm = normalize_timestamp(J.field(doc, "$.timestamp"))
    ts = F.col("timestamp_ms")
    return store.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.coalesce(is_object, F.lit(False))).alias("unparsable"),
        F.count_if(F.coalesce(is_object, F.lit(False))
                   & ~F.coalesce(pid == F.col("event_id"), F.lit(False))).alias("id_mismatch"),
        F.count_if(F.coalesce(is_object, F.lit(False))
                   & ~F.coalesce(norm == ts, F.lit(False))).alias("ts_mismatch"),
        F.count_if((ts < lo) | (ts > hi)).alias("outside_range"),
    )


def count_events(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """Stored row count and percent of an expected total, as the monitor shows it."""
    store = _store(spark, tables_dir)
    percent = F.lit(None).cast("double") if target == 0 else (
        F.col("stored_events") * 100.0 / F.lit(target)
    ).cast("double")
    return store.agg(F.count(F.lit(1)).alias("stored_events")).select(
        "stored_events", F.lit(target).cast("long").alias("target"), percent.alias("percent")
    )


def with_position_token(spark: SparkSession, tables_dir: str, v: int = T.TOKEN_VERSION,
                        exp: int = T.TOKEN_EXPIRY_MS) -> DataFrame:
    """A resume token per stored event that positions a feed at its time."""
    store = _store(spark, tables_dir)
    token = T.encode_token(F.col("event_id"), F.col("timestamp_ms"), F.lit(v), F.lit(exp))
    return store.select("event_id", token.alias("token"))


def assign_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored event labelled with its chunk under each run whose range holds it."""
    store = _store(spark, tables_dir).select("event_id", "timestamp_ms")
    runs = broadcast_if_small(landed.ingest_runs(spark, tables_dir).select(
        "run_id", "range_lo", "range_hi", "chunk_count"))
    return C.assign_runs(store, runs).select("run_id", "event_id", "chunk_id")


def chunk_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unevenly stored events spread over each run's equal-width chunks."""
    store = _store(spark, tables_dir).select("event_id", "timestamp_ms")
    runs_df = landed.ingest_runs(spark, tables_dir)
    runs = broadcast_if_small(runs_df.select("run_id", "range_lo", "range_hi", "chunk_count"))
    counts = C.assign_runs(store, runs).groupBy("run_id", "chunk_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    layout = C.chunk_layout(runs_df).select("run_id", "chunk_id", "chunk_count")
    per_chunk = layout.join(counts, ["run_id", "chunk_id"], "left").withColumn(
        "events", F.coalesce("_n", F.lit(0))
    )
    run_total = per_chunk.groupBy("run_id").agg(F.sum("events").alias("_t"))
    out = per_chunk.join(run_total, "run_id")
    share = F.when(F.col("_t") > 0, F.col("events") / F.col("_t"))
    skew = F.when(F.col("_t") > 0, F.col("events") / (F.col("_t") / F.col("chunk_count")))
    return out.select(
        "run_id", "chunk_id", "events", share.cast("double").alias("share"),
        skew.cast("double").alias("skew"),
    )


def balanced_chunk_bounds_approx(spark: SparkSession, tables_dir: str, lo: int = PLAUSIBLE_LO,
                                 hi: int = PLAUSIBLE_HI, n: int = 8) -> DataFrame:
    """Chunk bounds that split the stored events of ``[lo, hi]`` into n nearly equal counts.

    Cut points are approximate quantiles of the event times (a mergeable sketch, no
    sort of the table); each cut is then moved up to the next distinct time so that
    starts increase strictly, and events are counted per resulting chunk.
    """
    store = _store(spark, tables_dir).select("timestamp_ms")
    ts = F.col("timestamp_ms")
    inside = store.where((ts >= lo) & (ts <= hi))
    probs = [i / n for i in range(1, n)]
    cuts = inside.agg(F.percentile_approx("timestamp_ms", probs, 100000).alias("_c")) if n > 1 else \
        inside.agg(F.array().cast("array<long>").alias("_c"))
    found = cuts.first()[0]  # n - 1 numbers
    if found is None:  # no events: equal widths
        found = [math.floor(lo + (hi - lo) / n * i) for i in range(1, n)]
    # Starts: lo, then each cut above the start before it, with room for those after it.
    starts = [lo]
    for i, cut in enumerate(found, 1):
        starts.append(max(starts[-1] + 1, min(int(cut), hi - (n - 1 - i))))
    bounds = spark.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(zip(starts, [*starts[1:], hi + 1]))],
        "chunk_id int, chunk_start_ts long, chunk_end_ts long",
    )
    # Label each event by the starts at or below it: no join or shuffle finds its chunk.
    start_list = F.array(*[F.lit(s).cast("long") for s in starts])
    labelled = inside.select((F.size(F.filter(start_list, lambda s: s <= ts)) - 1).cast("int").alias("chunk_id"))
    counted = labelled.groupBy("chunk_id").agg(F.count(F.lit(1)).alias("events"))
    return bounds.join(counted, "chunk_id", "left").select(
        "chunk_id", "chunk_start_ts", "chunk_end_ts", F.coalesce("events", F.lit(0)).alias("events")
    )
