"""Reports over landed feed pages: envelopes, items, validity, ranges and repeats.

Every function takes the session and the folder that holds the landed tables and
returns a DataFrame; nothing is collected. Pages that share a page_id are one landing
and are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide import session
from eventide.functions.tokens import decode_token_ts
from eventide.operators import chunks as C
from eventide.operators import dedupe as D
from eventide.operators import ordered
from eventide.operators import pages as P
from eventide.operators.sizing import broadcast_if_small
from eventide.sources import landed

# Default layout of the time-chunk reports: 2025-12-25T22:00Z to 2026-02-01T00:53:20Z in 8 chunks.
DEFAULT_LO = 1766700000000
DEFAULT_HI = 1769900000000
DEFAULT_CHUNKS = 8


def _norm(spark: SparkSession, tables_dir: str, copies_matter: bool = True,
          where=None) -> DataFrame:
    """Normalised landed pages. Rows that share a page_id are exact copies; reports
    built only from distinct ids, least or greatest values, or first arrivals give the
    same answer with them, so they skip the shuffle that removes copies
    (``copies_matter=False``). ``where``, a predicate on page columns, is applied before
    copies are removed (copies agree on it), so it reaches the scan and shrinks the
    shuffle."""
    session.prepare(spark)
    pages = landed.feed_pages(spark, tables_dir)
    if where is not None:
        pages = pages.where(where)
    return P.normalize_pages(P.distinct_pages(pages) if copies_matter else pages)


def _fetched(spark: SparkSession, tables_dir: str, copies_matter: bool = True,
             where=None) -> DataFrame:
    return P.explode_events(_norm(spark, tables_dir, copies_matter, where))


def _valid(spark: SparkSession, tables_dir: str, payload: bool = False,
           copies_matter: bool = True, where=None) -> DataFrame:
    return P.to_events(_fetched(spark, tables_dir, copies_matter, where), payload=payload)


def normalize_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct page mapped to one page shape, whatever its status."""
    return _norm(spark, tables_dir).select(
        "page_id", "shape", "item_count", "has_more", "next_cursor", "total"
    )


def explode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per fetched item (an object with a string id), with its array index."""
    return _fetched(spark, tables_dir).select("page_id", "pos", "event_id")


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetched item's raw timestamp as epoch milliseconds, null when invalid."""
    return P.with_timestamps(_fetched(spark, tables_dir)).select("page_id", "pos", "timestamp_ms")


def to_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid fetched items as (id, time, whole raw item as JSON text); repeats kept."""
    return _valid(spark, tables_dir, payload=True).select(
        "page_id", "pos", "event_id", "timestamp_ms", "payload"
    )


def to_events_with_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetched item with its time and the reason validation would drop it."""
    return P.to_events_with_rejects(_fetched(spark, tables_dir)).select(
        "page_id", "pos", "event_id", "timestamp_ms", "reject_reason"
    )


def filter_range(spark: SparkSession, tables_dir: str, start: int | None = None,
                 end: int | None = None) -> DataFrame:
    """Valid events of run pages inside ``[start, end)`` or their page's own chunk."""
    ev = _valid(spark, tables_dir, where=F.col("run_id").isNotNull())
    return C.filter_range(ev, start, end).select(
        "page_id", "pos", "event_id", "timestamp_ms", "range_start", "range_end"
    )


def _chunk_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (run_id, chunk_id) of the landed pages, read from two columns only."""
    return landed.feed_pages(spark, tables_dir).select("run_id", "chunk_id").distinct()


def clip_at_boundary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chunk, valid events in fetch order up to the first one below the chunk."""
    ev = _valid(spark, tables_dir, where=F.col("run_id").isNotNull())
    return C.clip_at_boundary(ev, _chunk_keys(spark, tables_dir)).select(
        "run_id", "chunk_id", "page_id", "pos", "event_id", "timestamp_ms"
    )


def page_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per status-200 run page: fetched, valid, in-range counts and end-of-chunk flag."""
    norm = _norm(spark, tables_dir, where=F.col("run_id").isNotNull() & (F.col("http_status") == 200))
    return P.page_stats(norm).select(
        "page_id", "run_id", "chunk_id", "page_seq", "fetched", "valid", "in_range",
        "min_valid_ts", "ends_chunk",
    )


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per valid event id over all pages; the earliest arrival wins."""
    return D.dedupe_events(_valid(spark, tables_dir), carry=("timestamp_ms",)).select(
        "event_id", "page_id", "pos", "timestamp_ms", "copies"
    )


def new_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated landed events whose id the event store does not hold yet."""
    winners = D.dedupe_events(_valid(spark, tables_dir, copies_matter=False), carry=("timestamp_ms",))
    stored = landed.event_store(spark, tables_dir).select("event_id")
    return D.new_events(winners, stored).select("event_id", "page_id", "pos", "timestamp_ms")


def envelope_shape_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages, items and fetched items per run and envelope shape."""
    norm = _norm(spark, tables_dir)
    fetched_per_page = F.size(F.filter(
        F.coalesce("items", F.array().cast("array<variant>")),
        lambda x: F.schema_of_variant(F.try_variant_get(x, "$.id", "variant")) == "STRING",
    ))
    return norm.groupBy("run_id", "shape").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.col("item_count").cast("long")).alias("items"),
        F.sum(fetched_per_page.cast("long")).alias("fetched"),
    )


def http_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses per run, chunk and status with first and last arrival."""
    pages = P.distinct_pages(landed.feed_pages(spark, tables_dir).drop("body"))
    return pages.groupBy("run_id", "chunk_id", "http_status").agg(
        F.count(F.lit(1)).alias("pages"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )


def _previous_page(pages: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``prev_<c>`` from the page before in page_seq order within (run, chunk).

    Uses the blocked scan: a page's predecessor is found inside its block, or is the
    last page of the nearest earlier block, so no chunk is sorted in one task.
    """
    keys = ["run_id", "chunk_id"]
    block = F.floor(F.col("page_seq") / 4096)
    blk = pages.withColumn("_blk", block)
    last_of_block = blk.groupBy(*keys, "_blk").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("page_seq", "page_id")).alias("_last")
    )
    w_blocks = Window.partitionBy(*keys).orderBy("_blk")
    prev_block = last_of_block.select(*keys, "_blk", F.lag("_last").over(w_blocks).alias("_pb"))
    joined = ordered.join_null_safe(blk, prev_block, keys + ["_blk"], "left")
    w = Window.partitionBy(*keys, "_blk").orderBy("page_seq", "page_id")
    in_block = F.lag(F.struct(*[F.col(c) for c in cols])).over(w)
    prev = F.coalesce(in_block, F.col("_pb"))
    out = joined.withColumn("_prev", prev)
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.col(f"_prev.{c}"))
    return out.drop("_blk", "_pb", "_prev")


def page_chain_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable pages whose request cursor differs from the cursor the page before handed out."""
    usable = _norm(spark, tables_dir, where=F.col("run_id").isNotNull() & (F.col("http_status") == 200)).where(
        F.col("shape") != "invalid"
    ).select("page_id", "run_id", "chunk_id", "page_seq", "request_cursor", "next_cursor")
    chained = _previous_page(usable, ["page_id", "next_cursor"])
    breaks = F.col("prev_next_cursor").isNotNull() & (
        F.col("request_cursor").isNull() | (F.col("request_cursor") != F.col("prev_next_cursor"))
    )
    return chained.where(breaks).select(
        "page_id", "run_id", "chunk_id", "page_seq",
        F.col("prev_page_id"), "request_cursor", F.col("prev_next_cursor").alias("expected_cursor"),
    )


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids delivered more than once: copies, pages, distinct times, first and last."""
    ev = _valid(spark, tables_dir)
    return (
        ev.groupBy("event_id").agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("page_id").alias("pages"),
            F.count_distinct("timestamp_ms").alias("distinct_ts"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
        )
        .where(F.col("copies") >= 2)
    )


def conflicting_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose feed copies and stored row disagree on time, and the time a load keeps."""
    ev = _valid(spark, tables_dir, copies_matter=False)
    feed = ev.groupBy("event_id").agg(
        F.min("timestamp_ms").alias("f_min"),
        F.max("timestamp_ms").alias("f_max"),
        F.min(F.struct("fetched_at", "page_id", "pos", "timestamp_ms")).alias("_w"),
    )
    stored = landed.event_store(spark, tables_dir).select(
        "event_id", F.col("timestamp_ms").alias("stored_ts")
    )
    both = feed.join(stored, "event_id", "left")
    min_ts = F.least("f_min", "stored_ts")
    max_ts = F.greatest("f_max", "stored_ts")
    return (
        both.select(
            "event_id", min_ts.alias("min_ts"), max_ts.alias("max_ts"),
            F.col("_w.timestamp_ms").alias("winner_ts"), "stored_ts",
        )
        .where(F.col("min_ts") != F.col("max_ts"))
        .withColumn("kept_ts", F.coalesce("stored_ts", "winner_ts"))
    )


def early_stop_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chunk: in-range events kept by a range filter, by a stop at the first row
    below the chunk, and the difference."""
    ev = _valid(spark, tables_dir, where=F.col("run_id").isNotNull())
    keys = ["run_id", "chunk_id"]
    chunks_with_events = ev.select(*keys).distinct()
    filt = C.filter_range(ev).groupBy(*keys).agg(F.count(F.lit(1)).alias("kept_filter"))
    clip = C.clip_at_boundary(ev, _chunk_keys(spark, tables_dir)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("kept_clip"))
    out = ordered.join_null_safe(chunks_with_events, filt, keys, "left")
    out = ordered.join_null_safe(out, clip, keys, "left")
    return out.select(
        *keys,
        F.coalesce("kept_filter", F.lit(0)).alias("kept_filter"),
        F.coalesce("kept_clip", F.lit(0)).alias("kept_clip"),
    ).withColumn("lost", F.col("kept_filter") - F.col("kept_clip"))


def out_of_range_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chunk: valid landed events above, inside and below the chunk's range."""
    ev = _valid(spark, tables_dir, where=F.col("run_id").isNotNull())
    ts = F.col("timestamp_ms")
    # A missing bound puts no row above or below it; such rows count as inside.
    above = F.coalesce(ts >= F.col("chunk_end_ts"), F.lit(False))
    below = F.coalesce(ts < F.col("chunk_start_ts"), F.lit(False))
    return ev.groupBy("run_id", "chunk_id").agg(
        F.count_if(above).alias("above"),
        F.count_if(~above & ~below).alias("inside"),
        F.count_if(below).alias("below"),
    )


def page_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run with landed pages: how full the usable ones are against the page size asked
    for. A run whose pages are all unusable has zeros and no mean."""
    usable = _norm(spark, tables_dir, where=F.col("http_status") == 200).where(
        F.col("shape") != "invalid"
    ).select("run_id", "item_count", "has_more")
    runs = broadcast_if_small(landed.ingest_runs(spark, tables_dir).select("run_id", "page_limit"))
    n = F.col("item_count")
    landed_runs = landed.feed_pages(spark, tables_dir).select("run_id").distinct().join(runs.select("run_id"), "run_id")
    counts = (
        usable.join(runs, "run_id")
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.count_if(n == F.col("page_limit")).alias("full_pages"),
            F.count_if((n < F.col("page_limit")) & F.col("has_more")).alias("short_continuing"),
            F.count_if(n == 0).alias("empty_pages"),
            F.avg(n.cast("double")).alias("mean_items"),
        )
    )
    return landed_runs.join(counts, "run_id", "left").fillna(0, ["pages", "full_pages", "short_continuing", "empty_pages"])


def feed_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: the greatest total the feed reports against distinct valid ids landed."""
    norm = _norm(spark, tables_dir, copies_matter=False)
    reported = norm.groupBy("run_id").agg(F.max("total").alias("reported_total"))
    ids = (
        P.to_events(P.explode_events(norm), payload=False)
        .select("run_id", "event_id").distinct()
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("landed_ids"))
    )
    out = ordered.join_null_safe(reported, ids, ["run_id"], "left")
    ratio = F.when(
        F.col("reported_total").isNull() | (F.col("reported_total") == 0), F.lit(None)
    ).otherwise(F.col("landed_ids") / F.col("reported_total"))
    return out.select(
        "run_id", "reported_total",
        F.coalesce("landed_ids", F.lit(0)).alias("landed_ids"),
    ).withColumn("ratio", ratio.cast("double"))


def approx_distinct_ids_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: approximate distinct valid event ids (HyperLogLog++).

    The standard error is 0.5%, a quarter of the 2% that an estimate may be off."""
    ev = _valid(spark, tables_dir, copies_matter=False)
    return ev.groupBy("run_id").agg(F.approx_count_distinct("event_id", 0.005).alias("approx_ids"))


def discover_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time range and distinct events of the feed's valid events and of the store."""
    ev = _valid(spark, tables_dir, copies_matter=False)
    feed = ev.agg(
        F.min("timestamp_ms").alias("min_ts"), F.max("timestamp_ms").alias("max_ts"),
        F.count_distinct("event_id").alias("events"),
    ).select(F.lit("feed").alias("source"), "*")
    store = landed.event_store(spark, tables_dir).agg(
        F.min("timestamp_ms").alias("min_ts"), F.max("timestamp_ms").alias("max_ts"),
        F.count_distinct("event_id").alias("events"),
    ).select(F.lit("store").alias("source"), "*")
    return feed.unionByName(store)


def chunk_event_summary(spark: SparkSession, tables_dir: str, lo: int = DEFAULT_LO,
                        hi: int = DEFAULT_HI, n: int = DEFAULT_CHUNKS) -> DataFrame:
    """Distinct valid landed events per chunk of ``(lo, hi, n)`` with first and last time.

    Each deduplicated event gets its chunk arithmetically (no join), events are counted
    per chunk, and the n-row layout supplies empty chunks.
    """
    winners = D.dedupe_events(_valid(spark, tables_dir, copies_matter=False), carry=("timestamp_ms",))
    ts = F.col("timestamp_ms")
    labelled = winners.withColumn(
        "chunk_id", C.chunk_of(ts, F.lit(lo).cast("long"), F.lit(hi).cast("long"), F.lit(n))
    ).where(F.col("chunk_id").isNotNull())
    counts = labelled.groupBy("chunk_id").agg(
        F.count(F.lit(1)).alias("events"), F.min(ts).alias("min_ts"), F.max(ts).alias("max_ts")
    )
    layout = C.fixed_layout(spark, lo, hi, n)
    return layout.join(counts, "chunk_id", "left").select(
        "chunk_id", "chunk_start_ts", "chunk_end_ts",
        F.coalesce("events", F.lit(0)).alias("events"), "min_ts", "max_ts",
    )


def expiry_reseek_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each expired-cursor (400) page, did paging resume at the last known time?

    expected_ts is the least valid time of the latest earlier page that had one;
    the next status-200 page's request cursor must decode to it.
    """
    norm = _norm(spark, tables_dir, where=F.col("run_id").isNotNull())
    stats = P.page_stats(norm).select(
        "page_id", "run_id", "chunk_id", "page_seq", "http_status", "request_cursor",
        F.when(F.col("http_status") == 200, F.col("min_valid_ts")).alias("min_valid_ts"),
    )
    keys = ["run_id", "chunk_id"]
    block = F.floor(F.col("page_seq") / 4096)
    ok = F.col("http_status") == 200
    # Only status-200 pages carry a least valid time, so the value carried up to a 400
    # page comes from the pages before it.
    fwd = ordered.running(stats, keys, ["page_seq", "page_id"], block, carries=("min_valid_ts",))
    rev = stats.withColumn("_neg", -F.col("page_seq")).withColumn("_negid", -F.col("page_id"))
    rev = rev.withColumn("_next_ok", F.when(ok, F.struct("page_id", "request_cursor")))
    nxt = ordered.running(
        rev, keys, ["_neg", "_negid"], F.floor(F.col("_neg") / 4096), carries=("_next_ok",)
    ).select("page_id", F.col("carried__next_ok").alias("_n"))
    errors = fwd.where(F.col("http_status") == 400).select(
        "page_id", "run_id", "chunk_id", F.col("carried_min_valid_ts").alias("expected_ts")
    )
    joined = errors.join(nxt, "page_id", "left")
    reseek = decode_token_ts(F.col("_n.request_cursor"))
    return joined.select(
        "page_id", "run_id", "chunk_id", "expected_ts",
        F.col("_n.page_id").alias("next_page_id"), reseek.alias("reseek_ts"),
    ).withColumn(
        "matches",
        F.coalesce(F.col("expected_ts") == F.col("reseek_ts"), F.lit(False)),
    )


def refetch_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time ranges of every chunk that still have to be fetched, because no usable page came from there.

    A page is usable with status 200 and a known envelope. A chunk without pages is one
    whole range.
    """
    pages = _norm(spark, tables_dir, copies_matter=False, where=F.col("run_id").isNotNull())
    answers = F.coalesce(F.col("http_status") == 200, F.lit(False)) & (F.col("shape") != "invalid")
    return C.missing_ranges(C.chunk_layout(landed.ingest_runs(spark, tables_dir)), pages.select(
        "run_id", "chunk_id", decode_token_ts("request_cursor").alias("requested"), F.col("request_cursor").isNull().alias("at_end"),
        answers.alias("answers"), F.when(answers & F.col("has_more"), decode_token_ts("next_cursor")).alias("next_ts")))
