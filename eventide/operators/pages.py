"""Landed pages: unwrap envelopes, explode items, project and validate events.

A landed page row holds one feed response. Three envelopes occur, tested in order:

* ``nested``: ``$.data.data`` is an array; paging from ``$.data.pagination``, total from
  ``$.data.meta.total``.
* ``paginated``: ``$.data`` is an array and ``$.pagination`` an object; paging from
  ``$.pagination`` only (an empty pagination object hides a root ``hasMore``).
* ``flat``: ``$.data`` is an array; paging from the root, total from ``$.meta.total``.

Anything else (unparsable, null, a non-object root, ``{"data": null}``) is ``invalid``
and holds no items.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide import session
from eventide.functions import json as J
from eventide.functions.timestamps import normalize_timestamp
from eventide.operators.sizing import BROADCAST_MAX_ROWS

PAGE_KEYS = [
    "page_id", "run_id", "chunk_id", "chunk_start_ts", "chunk_end_ts", "page_seq",
    "request_cursor", "http_status", "fetched_at",
]


def distinct_pages(feed_pages: DataFrame) -> DataFrame:
    """One row per page_id: rows that share a page_id are exact copies of one landing.

    Few pages have copies, so these are found from the ids and the rows' places in their
    files, and dropped where they are read: no body is shuffled. Rows that do not come
    straight from files, or more repeated pages than can be broadcast, are grouped instead.
    """
    try:
        placed = feed_pages.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_place"))
    except AnalysisException:  # no file behind these rows
        return feed_pages.dropDuplicates(["page_id"])
    first = placed.groupBy("page_id").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    repeated = first.where("_n > 1").select("page_id", "_first")
    found = repeated.limit(BROADCAST_MAX_ROWS + 1).count()
    if not found:
        return feed_pages
    if found > BROADCAST_MAX_ROWS:
        return feed_pages.dropDuplicates(["page_id"])
    kept = placed.join(F.broadcast(repeated), "page_id", "left").where("_first is null or _place = _first")
    return kept.select(*feed_pages.columns)


@session.built_once
def _envelope() -> dict[str, Column]:
    """The columns that normalize_pages adds, from _doc, _nested and _flat."""
    doc = F.col("_doc")
    shape = (
        F.when(F.col("_nested").isNotNull(), F.lit("nested"))
        .when(F.col("_flat").isNotNull()
              & J.kind(J.field(doc, "$.pagination")).startswith("OBJECT"), F.lit("paginated"))
        .when(F.col("_flat").isNotNull(), F.lit("flat"))
        .when(J.too_large("body", doc), F.raise_error(F.concat(
            F.lit("The body of page "), F.col("page_id").cast("string"), F.lit(" is too large to parse"))).cast("string"))
        .otherwise(F.lit("invalid"))
    )

    def paging(name: str) -> Column:
        s = F.col("shape")
        return (
            F.when(s == "nested", J.field(doc, f"$.data.pagination.{name}"))
            .when(s == "paginated", J.field(doc, f"$.pagination.{name}"))
            .when(s == "flat", J.field(doc, f"$.{name}"))
        )

    total = (
        F.when(F.col("shape") == "nested", J.field(doc, "$.data.meta.total"))
        .when(F.col("shape").isin("paginated", "flat"), J.field(doc, "$.meta.total"))
    )
    items = F.coalesce(F.col("_nested"), F.col("_flat"))
    return {
        "shape": shape,
        "items": items,
        "item_count": F.coalesce(F.size(items), F.lit(0)).cast("int"),
        "has_more": J.is_true(paging("hasMore")),
        "next_cursor": J.string_value(paging("nextCursor")),
        "total": J.integer_value(total),
    }


def normalize_pages(pages: DataFrame) -> DataFrame:
    """Add shape, items (array of variants), item_count, has_more, next_cursor, total.

    The body column is replaced by the parsed items so later steps never parse twice.
    A body that is a JSON object too large to parse (over 128 MiB) fails the job and names
    its page; it is never taken for an invalid one.
    """
    doc, added = F.col("_doc"), dict(_envelope())
    parsed = pages.withColumn("_doc", J.parse("body")).withColumns({
        "_nested": F.try_variant_get(doc, "$.data.data", "array<variant>"),
        "_flat": F.try_variant_get(doc, "$.data", "array<variant>"),
    })
    return (
        parsed.withColumn("shape", added.pop("shape")).withColumns(added)
        .drop("_doc", "_nested", "_flat", "body")
    )


def explode_items(norm_pages: DataFrame) -> DataFrame:
    """One row per array item of every page: page columns, pos (0-based) and item."""
    keep = [c for c in norm_pages.columns if c not in ("items",)]
    return norm_pages.select(*keep, F.posexplode("items").alias("pos", "item"))


def _facts(x: Column) -> Column:
    """Per-item facts computed once, inside the page's array: the item, whether it is
    fetched (an object with a string id), the id and the normalised time."""
    id_v = J.field(x, "$.id")
    return F.struct(
        x.alias("item"),
        (J.kind(id_v) == "STRING").alias("fetched"),
        F.try_variant_get(id_v, "$", "string").alias("event_id"),
        normalize_timestamp(J.field(x, "$.timestamp")).alias("timestamp_ms"),
    )


def explode_events(norm_pages: DataFrame) -> DataFrame:
    """Fetched items: objects whose ``id`` is a JSON string (the empty string included).

    pos keeps the index in the page's array over all items, fetched or not. The id is
    kept exactly as given. Each item's id and normalised time are computed in the same
    pass (inside the array, before the explode), so later filters on them read a
    column instead of evaluating the parse again.
    """
    keep = [c for c in norm_pages.columns if c != "items"]
    exploded = norm_pages.select(*keep, F.posexplode(F.transform("items", _facts)).alias("pos", "_f"))
    return exploded.where(F.col("_f.fetched")).select(
        *keep, "pos", "_f.item", "_f.event_id", "_f.timestamp_ms"
    )


def with_timestamps(events: DataFrame) -> DataFrame:
    """Add the item's raw timestamp normalised to epoch milliseconds (null if invalid)."""
    if "timestamp_ms" in events.columns:
        return events
    return events.withColumn("timestamp_ms", normalize_timestamp(J.field("item", "$.timestamp")))


def with_payload(events: DataFrame) -> DataFrame:
    """Add the whole raw item, as received, as JSON text."""
    return events.withColumn("payload", F.to_json("item"))


def reject_reason(event_id: Column, timestamp_ms: Column) -> Column:
    """Why a fetched item is dropped by validation, or null when it is valid."""
    return (
        F.when(event_id == "", F.lit("empty_id"))
        .when(timestamp_ms.isNull(), F.lit("bad_timestamp"))
    )


def to_events_with_rejects(fetched: DataFrame) -> DataFrame:
    """Every fetched item with timestamp_ms and its reject_reason (null when valid)."""
    return with_timestamps(fetched).withColumn(
        "reject_reason", reject_reason(F.col("event_id"), F.col("timestamp_ms"))
    )


def to_events(fetched: DataFrame, payload: bool = True) -> DataFrame:
    """Valid events: non-empty id and a timestamp that normalises. Repeats are kept."""
    valid = with_timestamps(fetched).where((F.col("event_id") != "") & F.col("timestamp_ms").isNotNull())
    return with_payload(valid) if payload else valid


def landed_events(feed_pages: DataFrame, payload: bool = True) -> DataFrame:
    """Valid events of all distinct landed pages, whatever their status."""
    return to_events(explode_events(normalize_pages(distinct_pages(feed_pages))), payload)


def loadable_pages(feed_pages: DataFrame) -> DataFrame:
    """Pages that a load reads: status 200 with a recognised envelope. Copies stay."""
    return normalize_pages(feed_pages.where(F.col("http_status") == 200)).where(F.col("shape") != "invalid")


def in_chunk(ts: Column | None = None) -> Column:
    """Keep rule of a load: inside the page's half-open chunk, or any time without a run."""
    ts = F.col("timestamp_ms") if ts is None else ts
    return F.col("run_id").isNull() | (
        (ts >= F.col("chunk_start_ts")) & (ts < F.col("chunk_end_ts"))
    )


def _item_facts(x: Column) -> Column:
    id_v = J.field(x, "$.id")
    fetched = J.kind(id_v) == "STRING"
    ts = normalize_timestamp(J.field(x, "$.timestamp"))
    valid = fetched & (F.try_variant_get(id_v, "$", "string") != "") & ts.isNotNull()
    return F.struct(fetched.alias("fetched"), F.when(valid, ts).alias("ts"))


def page_stats(norm_pages: DataFrame) -> DataFrame:
    """Per page: fetched, valid and in-range counts, least valid time, end-of-chunk flag.

    Counted inside each page's own item array, so no shuffle is needed and a page
    with no items keeps its row with zeros. The least valid time includes rows outside
    the chunk. A page ends its chunk when a valid time falls below the chunk start,
    the page claims no more, or it hands out no next cursor.
    """
    facts = F.transform(F.coalesce("items", F.array().cast("array<variant>")), _item_facts)
    start, end = F.col("chunk_start_ts"), F.col("chunk_end_ts")
    counted = (
        norm_pages.withColumn("_facts", facts)
        .withColumn("fetched", F.size(F.filter("_facts", lambda f: f["fetched"])).cast("long"))
        .withColumn("valid", F.size(F.filter("_facts", lambda f: f["ts"].isNotNull())).cast("long"))
        .withColumn("in_range", F.size(F.filter(
            "_facts", lambda f: (f["ts"] >= start) & (f["ts"] < end))).cast("long"))
        .withColumn("min_valid_ts", F.array_min(F.transform("_facts", lambda f: f["ts"])))
        .withColumn("_below", F.exists("_facts", lambda f: f["ts"] < start))
    )
    ends = (
        F.coalesce(F.col("_below"), F.lit(False))
        | ~F.col("has_more")
        | F.col("next_cursor").isNull()
        | (F.col("next_cursor") == "")
    )
    return counted.withColumn("ends_chunk", ends).drop("_facts", "_below")
