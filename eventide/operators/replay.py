"""Loads of landed pages in time windows: what each stores, logs and rejects.

Many loads are worked out together. They count as run one after another, so each sees
what the earlier ones stored, but every page is parsed once and every id is settled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide import session
from eventide.functions import json as J
from eventide.functions.timestamps import normalize_timestamp
from eventide.operators import dedupe as D
from eventide.operators import pages as P
from eventide.operators.sizing import broadcast_if_small
from eventide.operators.store import LOG_COLUMNS, PAGE_FIELDS, EventStore, _listed

PAGE_REASONS = ("http_error", "bad_body")
ITEM_REASONS = ("not_object", "no_string_id", "empty_id", "bad_timestamp", "above_chunk", "below_chunk", "repeat", "stored")

JUDGED_SCHEMA = (
    "page_id long, run_id string, chunk_id int, chunk_start_ts long, chunk_end_ts long, page_seq long, "
    "fetched_at timestamp, next_cursor string, has_more boolean, pos int, reason string, raw string, "
    "event_id string, timestamp_ms long, fetched long, last_ts long, exhausted boolean, kind string"
)


def judge_pages(pages: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse landed pages once and write every page and item, with why a load would drop it.

    Page rows have the reason 'http_error' (a status other than 200), 'bad_body' (an
    unrecognised envelope) or none, then with fetched items, least valid time and whether
    the page ends its chunk. Items of usable pages have the first that applies of
    'not_object', 'no_string_id', 'empty_id', 'bad_timestamp', 'above_chunk' and
    'below_chunk' (pages with a run), or none. ``raw`` is a rejected page's body or an
    item's JSON text. Rows lie below ``path``, a new folder. Returns (pages, items).
    """
    norm = P.normalize_pages(P.distinct_pages(pages).withColumn("_body", F.col("body")))
    status_ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    usable = status_ok & (F.col("shape") != "invalid")
    start, end, has_run = F.col("chunk_start_ts"), F.col("chunk_end_ts"), F.col("run_id").isNotNull()

    def item(x: Column, i: Column) -> Column:
        raw, id_v = F.to_json(x), J.field(x, "$.id")
        eid = F.when(J.kind(id_v) == "STRING", F.try_variant_get(id_v, "$", "string"))
        ts = normalize_timestamp(J.field(x, "$.timestamp"))
        reason = (
            F.when(~raw.startswith("{"), F.lit("not_object"))
            .when(eid.isNull(), F.lit("no_string_id"))
            .when(eid == "", F.lit("empty_id"))
            .when(ts.isNull(), F.lit("bad_timestamp"))
            # A missing bound holds no event: such items count as outside that side.
            .when(has_run & F.coalesce(ts >= end, F.lit(True)), F.lit("above_chunk"))
            .when(has_run & F.coalesce(ts < start, F.lit(True)), F.lit("below_chunk"))
        )
        return F.struct(i.alias("pos"), reason.alias("reason"), raw.alias("raw"), eid.alias("event_id"), ts.alias("timestamp_ms"))

    none = lambda kind: F.lit(None).cast(kind)
    valid = F.transform(F.filter("_items", lambda f: (f["event_id"] != "") & f["timestamp_ms"].isNotNull()), lambda f: f["timestamp_ms"])
    below = F.coalesce(F.exists(valid, lambda ts: ts < start), F.lit(False))
    page = F.struct(
        F.lit("page").alias("kind"), none("int").alias("pos"),
        F.when(~status_ok, F.lit("http_error")).when(~usable, F.lit("bad_body")).alias("reason"),
        F.when(~usable, F.col("_body")).alias("raw"), none("string").alias("event_id"), none("long").alias("timestamp_ms"),
        F.size(F.filter("_items", lambda f: f["event_id"].isNotNull())).cast("long").alias("fetched"),
        F.array_min(valid).alias("last_ts"),
        (below | ~F.col("has_more") | F.coalesce(F.col("next_cursor") == "", F.lit(True))).alias("exhausted"))
    items = F.transform("_items", lambda f: F.struct(
        F.lit("item").alias("kind"), f["pos"].alias("pos"), f["reason"].alias("reason"), f["raw"].alias("raw"),
        f["event_id"].alias("event_id"), f["timestamp_ms"].alias("timestamp_ms"), none("long").alias("fetched"),
        none("long").alias("last_ts"), none("boolean").alias("exhausted")))
    judged = F.when(usable, F.transform("items", item)).otherwise(
        F.array().cast("array<struct<pos:int,reason:string,raw:string,event_id:string,timestamp_ms:bigint>>"))
    rows = norm.withColumn("_items", judged).select(*PAGE_FIELDS, F.explode(F.concat(F.array(page), items)).alias("_r"))
    rows.select(*PAGE_FIELDS, "_r.*").write.option("compression", "zstd").partitionBy("kind").parquet(path)
    staged = pages.sparkSession.read.schema(JUDGED_SCHEMA).parquet(path)
    return staged.where("kind = 'page'"), staged.where("kind = 'item'")


def settle(kept: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Which copy of an id wins in each load, and whether it is stored.

    ``kept`` has the items that pass all other rules: turn (the loads' order), event_id,
    fetched_at, page_id and pos. The first arrival wins; it is stored in the first load
    that has its id, unless ``stored_ids`` hold it. Returned are turn, event_id, won_page,
    won_pos and inserted.
    """
    won = kept.groupBy("turn", "event_id").agg(F.min(F.struct(*D.ARRIVAL)).alias("_w"))
    first = won.groupBy("event_id").agg(F.min("turn").alias("first_turn"))
    new = D.new_events(first, stored_ids, batch_ids=kept)
    return won.join(new, "event_id", "left").select(
        "turn", "event_id", F.col("_w.page_id").alias("won_page"), F.col("_w.pos").alias("won_pos"),
        F.coalesce(F.col("turn") == F.col("first_turn"), F.lit(False)).alias("inserted"))


def late_reason() -> Column:
    """Why a kept item is not stored after all, given what ``settle`` says of its id."""
    won = (F.col("page_id") == F.col("won_page")) & (F.col("pos") == F.col("won_pos"))
    return F.when(~won, F.lit("repeat")).when(~F.col("inserted"), F.lit("stored"))


def in_windows(pages: DataFrame, loads: DataFrame) -> DataFrame:
    """Each page of every load: ``pages`` whose fetched_at lies in ``[fetched_from, fetched_until)``.

    Windows may overlap and repeat. They are cut at full hours, so that pages meet only
    the windows of their hour.
    """
    hour = lambda at: F.floor(F.unix_micros(at) / 3_600_000_000)
    open_ = loads.where("fetched_from < fetched_until").withColumn(
        "_hour", F.explode(F.sequence(hour(F.col("fetched_from")), hour(F.col("fetched_until")))))
    both = pages.withColumn("_hour", hour(F.col("fetched_at"))).join(broadcast_if_small(open_), "_hour")
    return both.where("fetched_at >= fetched_from and fetched_at < fetched_until").drop("_hour", "fetched_from", "fetched_until")


def apply_loads(store: EventStore, pages: DataFrame, loads: DataFrame) -> int:
    """Run loads of landed pages into ``store``, each as a batch of its own; returns how many ran.

    ``loads`` has load_id, fetched_from, fetched_until and committed_at. Those with a
    committed_at run in the order of (committed_at, load_id), each over the distinct pages
    fetched in its window, also ones that an earlier load took. A load's rows, page log and
    rejects are written under its load_id and appear together. Loads that the store already
    has change nothing, and withdrawn pages are skipped.
    """
    spark = store.spark
    # A row for each load, as in the store's own list of batches.
    times = ["fetched_from", "fetched_until", "committed_at"]
    known = loads.where("committed_at is not null").select("load_id", *[F.unix_micros(t).alias(t) for t in times]).collect()
    due = sorted((r for r in known if not store.has(r.load_id)), key=lambda r: (r.committed_at, r.load_id))
    if not due:
        return 0
    turns = spark.createDataFrame([(i, *r) for i, r in enumerate(due)], ["turn", "batch_id", *times]).withColumns(
        {t: F.timestamp_micros(t) for t in times})
    judged, items = judge_pages(store.sound(pages), store.folder("stage"))
    taken = store.folder("stage")
    in_windows(judged.select("page_id", "fetched_at"), turns).select("page_id", "turn", "batch_id", "committed_at").write.parquet(taken)
    taken = spark.read.schema("page_id long, turn long, batch_id long, committed_at timestamp").parquet(taken)

    kept = items.where("reason is null").select("event_id", *D.ARRIVAL).join(taken.select("page_id", "turn"), "page_id")
    settled, runner = store.folder("stage"), kept.sparkSession
    with session.conf_scope(runner, session.id_filter_conf(runner, items.count())):
        settle(kept, store.ids()).write.option("compression", "zstd").parquet(settled)
    settled = spark.read.schema("turn long, event_id string, won_page long, won_pos int, inserted boolean").parquet(settled)

    stored = settled.where("inserted").select("turn", F.col("won_page").alias("page_id"), F.col("won_pos").alias("pos"))
    load = taken.select("page_id", "turn", "batch_id", F.col("committed_at").alias("ingested_at"))
    rows = items.join(stored, ["page_id", "pos"]).join(load, ["page_id", "turn"])
    per_page = stored.groupBy("page_id", "turn").agg(F.count(F.lit(1)).alias("inserted"))
    log = judged.where("reason is null").join(taken, "page_id").join(per_page, ["page_id", "turn"], "left").withColumn(
        "inserted", F.coalesce("inserted", F.lit(0)))
    early = judged.unionByName(items).where("reason is not null").join(taken, "page_id")
    late = items.where("reason is null").join(taken, "page_id").join(settled, ["turn", "event_id"]).withColumn(
        "reason", late_reason()).where("reason is not null")
    columns = ["page_id", "pos", "reason", "raw", "batch_id"]
    tables = {"data": rows.select("event_id", "timestamp_ms", F.col("raw").alias("payload"), "ingested_at", "batch_id"),
              "log": log.select(*LOG_COLUMNS), "rejects": early.select(*columns).unionByName(late.select(*columns))}
    folders = {}
    for table, df in tables.items():
        folder = store.folder(table)
        df.withColumn("load", F.col("batch_id")).hint("rebalance", "load").write.option("compression", "zstd").partitionBy("load").parquet(folder)
        folders |= {(table, name): f"{folder}/{name}" for name in _listed(spark, folder)}
    store.publish([*store.parts(), *[
        {"batches": [[r.load_id, r.load_id]], **{t: folders.get((t, f"load={r.load_id}")) for t in tables}} for r in due]])
    return len(due)
