"""Landed-page jobs checked against the plain-Python statement of the rules."""

import json
from collections import Counter

import pytest

from eventide.plans import landing, load

from . import brute
from .conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def tables(request):
    return data_dir(request.param)


def rows(df, *cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_normalize_pages(spark, tables):
    expected = Counter()
    for p in brute.pages(tables):
        shape, arr, more, cursor, total = brute.normalize(p["body"])
        expected[(p["page_id"], shape, len(arr), more, cursor, total)] += 1
    got = rows(landing.normalize_pages(spark, tables),
               "page_id", "shape", "item_count", "has_more", "next_cursor", "total")
    assert got == expected


def test_explode_events_and_timestamps(spark, tables):
    expected = Counter((p["page_id"], i, it["id"], brute.norm_ts(it.get("timestamp")))
                       for p, i, it in brute.items(tables))
    got = rows(landing.to_events_with_rejects(spark, tables), "page_id", "pos", "event_id", "timestamp_ms")
    assert got == expected


def test_to_events_payload_is_the_raw_item(spark, tables):
    expected = {(p["page_id"], i): (eid, ts, it) for p, i, eid, ts, it in brute.valid_events(tables)}
    got = {(r.page_id, r.pos): (r.event_id, r.timestamp_ms, json.loads(r.payload))
           for r in landing.to_events(spark, tables).collect()}
    assert got == expected


def test_rejects_partition_fetched_items(spark, tables):
    df = landing.to_events_with_rejects(spark, tables)
    reasons = Counter(r.reject_reason for r in df.select("reject_reason").collect())
    valid = len(brute.valid_events(tables))
    assert reasons[None] == valid
    assert sum(reasons.values()) == len(brute.items(tables))


def test_dedupe_events(spark, tables):
    events = brute.valid_events(tables)
    copies = Counter(e[2] for e in events)
    expected = Counter((k, e[0]["page_id"], e[1], e[3], copies[k])
                       for k, e in brute.winners(events).items())
    got = rows(landing.dedupe_events(spark, tables), "event_id", "page_id", "pos", "timestamp_ms", "copies")
    assert got == expected


def test_new_events(spark, tables):
    stored = brute.stored_ids(tables)
    expected = {k for k in brute.winners(brute.valid_events(tables)) if k not in stored}
    got = {r.event_id for r in landing.new_events(spark, tables).collect()}
    assert got == expected


def test_page_stats(spark, tables):
    expected = Counter()
    for p in brute.pages(tables):
        if p["run_id"] is None or p["http_status"] != 200:
            continue
        shape, arr, more, cursor, _ = brute.normalize(p["body"])
        fetched = [it for it in arr if isinstance(it, dict) and isinstance(it.get("id"), str)]
        ts = [brute.norm_ts(it.get("timestamp")) for it in fetched if it["id"] != ""]
        ts = [t for t in ts if t is not None]
        lo, hi = p["chunk_start_ts"], p["chunk_end_ts"]
        inside = [t for t in ts if lo is not None and hi is not None and lo <= t < hi]
        ends = any(lo is not None and t < lo for t in ts) or not more or not cursor
        expected[(p["page_id"], len(fetched), len(ts), len(inside), min(ts) if ts else None, ends)] += 1
    got = rows(landing.page_stats(spark, tables),
               "page_id", "fetched", "valid", "in_range", "min_valid_ts", "ends_chunk")
    assert got == expected


def _run_events(tables):
    return [e for e in brute.valid_events(tables) if e[0]["run_id"] is not None]


def test_filter_range_and_clip(spark, tables):
    events = _run_events(tables)
    inside = Counter((e[0]["page_id"], e[1]) for e in events
                     if None not in (e[0]["chunk_start_ts"], e[0]["chunk_end_ts"])
                     and e[0]["chunk_start_ts"] <= e[3] < e[0]["chunk_end_ts"])
    assert rows(landing.filter_range(spark, tables), "page_id", "pos") == inside
    by_chunk = {}
    for e in sorted(events, key=lambda e: (e[0]["page_seq"], e[1])):
        by_chunk.setdefault((e[0]["run_id"], e[0]["chunk_id"]), []).append(e)
    clipped = Counter()
    for chunk_rows in by_chunk.values():
        for e in chunk_rows:
            lo, hi = e[0]["chunk_start_ts"], e[0]["chunk_end_ts"]
            if lo is not None and e[3] < lo:
                break
            if lo is not None and hi is not None and e[3] < hi:
                clipped[(e[0]["page_id"], e[1])] += 1
    assert rows(landing.clip_at_boundary(spark, tables), "page_id", "pos") == clipped
    assert not (clipped - inside)


def test_out_of_range_events(spark, tables):
    expected = Counter()
    for e in _run_events(tables):
        p = e[0]
        lo, hi = p["chunk_start_ts"], p["chunk_end_ts"]
        where = ("above" if hi is not None and e[3] >= hi
                 else "below" if lo is not None and e[3] < lo else "inside")
        expected[(p["run_id"], p["chunk_id"], where)] += 1
    got = Counter()
    for r in landing.out_of_range_events(spark, tables).collect():
        for where in ("above", "inside", "below"):
            if r[where]:
                got[(r.run_id, r.chunk_id, where)] += r[where]
    assert got == expected


def test_backfill_load_appends_new_winners_once(spark, tables):
    kept = brute.kept_by_load(tables)
    stored = brute.stored_ids(tables)
    expected = {k: (e[3], e[4]) for k, e in brute.winners(kept).items() if k not in stored}
    out = load.backfill_load(spark, tables).collect()
    got = {r.event_id: (r.timestamp_ms, json.loads(r.payload)) for r in out}
    assert len(out) == len(got)
    assert got == expected


def test_feed_to_store_reconcile(spark, tables):
    stored = brute.stored_ids(tables)
    ids = {}
    for e in brute.kept_by_load(tables):
        ids.setdefault(e[0]["run_id"], set()).add(e[2])
    expected = Counter((run, len(s), len(s & stored), len(s - stored)) for run, s in ids.items())
    got = rows(load.feed_to_store_reconcile(spark, tables), "run_id", "kept_ids", "already_stored", "new_ids")
    assert got == expected


def test_approx_distinct_ids_within_two_percent(spark, tables):
    exact = {}
    for e in brute.valid_events(tables):
        exact.setdefault(e[0]["run_id"], set()).add(e[2])
    got = {r.run_id: r.approx_ids for r in landing.approx_distinct_ids_landed(spark, tables).collect()}
    assert set(got) == set(exact)
    for run, ids in exact.items():
        assert abs(got[run] - len(ids)) <= 0.02 * len(ids)


def test_quarantine_covers_every_rejected_item(spark, tables):
    rejects = load.quarantine_rejects(spark, tables)
    item_rows = Counter(r.reason for r in rejects.where("pos is not null").collect())
    kept = brute.kept_by_load(tables)
    stored = brute.stored_ids(tables)
    win = brute.winners(kept)
    accepted = sum(1 for k in win if k not in stored)
    usable_items = sum(
        len(brute.normalize(p["body"])[1]) for p in brute.pages(tables)
        if p["http_status"] == 200 and brute.normalize(p["body"])[0] != "invalid"
    )
    assert sum(item_rows.values()) + accepted == usable_items
    assert item_rows["repeat"] == len(kept) - len(win)
    assert item_rows["stored"] == sum(1 for k in win if k in stored)
