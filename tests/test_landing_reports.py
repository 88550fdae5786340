"""More landed-page and progress reports checked against plain-Python statements."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from eventide.plans import landing, load, progress

from . import brute
from .conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


def test_envelope_mix_and_totals(spark, tables):
    mix, totals, ids = Counter(), {}, defaultdict(set)
    for p in brute.pages(tables):
        shape, arr, _, _, total = brute.normalize(p["body"])
        fetched = sum(1 for it in arr if isinstance(it, dict) and isinstance(it.get("id"), str))
        mix[(p["run_id"], shape, "pages")] += 1
        mix[(p["run_id"], shape, "items")] += len(arr)
        mix[(p["run_id"], shape, "fetched")] += fetched
        if total is not None:
            totals[p["run_id"]] = max(totals.get(p["run_id"], total), total)
        totals.setdefault(p["run_id"], None)
    for e in brute.valid_events(tables):
        ids[e[0]["run_id"]].add(e[2])
    got = Counter()
    for r in landing.envelope_shape_mix(spark, tables).collect():
        for c in ("pages", "items", "fetched"):
            got[(r.run_id, r.shape, c)] += r[c]
    assert +got == +mix
    out = {r.run_id: (r.reported_total, r.landed_ids, r.ratio) for r in landing.feed_total_check(spark, tables).collect()}
    for run, total in totals.items():
        n = len(ids[run])
        assert out[run][:2] == (total, n)
        assert out[run][2] == (None if not total else pytest.approx(n / total))


def test_page_size_profile(spark, tables):
    limits = {r["run_id"]: r["page_limit"] for r in pq.read_table(f"{tables}/ingest_runs.parquet").to_pylist()}
    acc = defaultdict(list)
    for p in brute.pages(tables):
        shape, arr, more, _, _ = brute.normalize(p["body"])
        if p["run_id"] in limits and p["http_status"] == 200 and shape != "invalid":
            acc[p["run_id"]].append((len(arr), more))
    got = {r.run_id: tuple(r)[1:] for r in landing.page_size_profile(spark, tables).collect()}
    for run, pages in acc.items():
        lim = limits[run]
        assert got[run] == (len(pages), sum(n == lim for n, _ in pages), sum(n < lim and m for n, m in pages),
                            sum(n == 0 for n, _ in pages), pytest.approx(sum(n for n, _ in pages) / len(pages)))
    assert set(got) == set(acc)


def test_redeliveries_and_conflicts(spark, tables):
    events = brute.valid_events(tables)
    by_id = defaultdict(list)
    for e in events:
        by_id[e[2]].append(e)
    got = {r.event_id: tuple(r)[1:] for r in landing.redelivery_report(spark, tables).collect()}
    expected = {k: (len(v), len({e[0]["page_id"] for e in v}), len({e[3] for e in v}),
                    min(e[0]["fetched_at"] for e in v), max(e[0]["fetched_at"] for e in v))
                for k, v in by_id.items() if len(v) >= 2}
    assert set(got) == set(expected)
    for k, v in expected.items():
        g = got[k]
        assert g[:3] == v[:3]
        assert g[3].replace(tzinfo=None) == v[3].astimezone(dt.timezone.utc).replace(tzinfo=None)
    stored = {r["event_id"]: r["timestamp_ms"] for r in
              pq.read_table(f"{tables}/event_store.parquet", columns=["event_id", "timestamp_ms"]).to_pylist()}
    win = brute.winners(events)
    expected = {}
    for k, v in by_id.items():
        values = {e[3] for e in v} | ({stored[k]} if k in stored else set())
        if len(values) > 1:
            st = stored.get(k)
            expected[k] = (min(values), max(values), win[k][3], st, st if st is not None else win[k][3])
    got = {r.event_id: tuple(r)[1:] for r in landing.conflicting_copies(spark, tables).collect()}
    assert got == expected


def test_early_stop_loss_and_rejects(spark, tables):
    filt = Counter((r.page_id, r.pos) for r in landing.filter_range(spark, tables).collect())
    by_page = {p["page_id"]: p for p in brute.pages(tables)}
    kept_filter = Counter((by_page[k[0]]["run_id"], by_page[k[0]]["chunk_id"]) for k in filt.elements())
    clip = landing.clip_at_boundary(spark, tables).collect()
    kept_clip = Counter((r.run_id, r.chunk_id) for r in clip)
    chunks = {(e[0]["run_id"], e[0]["chunk_id"]) for e in brute.valid_events(tables) if e[0]["run_id"] is not None}
    got = {(r.run_id, r.chunk_id): (r.kept_filter, r.kept_clip, r.lost) for r in landing.early_stop_loss(spark, tables).collect()}
    assert got == {c: (kept_filter[c], kept_clip[c], kept_filter[c] - kept_clip[c]) for c in chunks}
    q = load.quarantine_rejects(spark, tables).where("pos is not null").collect()
    expected = Counter((by_page[r.page_id]["run_id"], by_page[r.page_id]["chunk_id"], r.reason) for r in q)
    got = Counter({(r.run_id, r.chunk_id, r.reason): r.items for r in load.reject_reasons_by_chunk(spark, tables).collect()})
    assert got == expected


def test_incremental_and_append(spark, tables):
    since = dt.datetime(2026, 2, 3, tzinfo=dt.timezone.utc)
    stored = brute.stored_ids(tables)
    kept = [e for e in brute.kept_by_load(tables) if e[0]["fetched_at"] >= since]
    expected = {k for k in brute.winners(kept) if k not in stored}
    assert {r.event_id for r in load.incremental_load(spark, tables).collect()} == expected
    batch = [e for e in brute.valid_events(tables) if e[0]["run_id"] == load.DEFAULT_BATCH_RUN]
    new = {k: e[3] for k, e in brute.winners(batch).items() if k not in stored}
    out = load.append_events(spark, tables).collect()
    assert len(out) == len(stored) + len(new)
    assert {r.event_id: r.timestamp_ms for r in out if r.is_new} == new


def test_snapshot_agrees_with_its_parts(spark, tables):
    snap = {r.run_id: r for r in progress.progress_snapshot(spark, tables).collect()}
    totals = {r.run_id: r for r in progress.ingest_totals(spark, tables).collect()}
    eta = progress.completion_eta(spark, tables).collect()
    rates = {r.batch_id: r for r in progress.throughput_ema(spark, tables).collect()}
    assert set(snap) == set(totals)
    last = {}
    for r in eta:
        key = (rates[r.batch_id].sampled_at, r.batch_id)
        if r.run_id not in last or key > last[r.run_id][0]:
            last[r.run_id] = (key, r)
    for run, s in snap.items():
        t = totals[run]
        assert (s.total_fetched, s.total_inserted, s.active_chunks) == (t.total_fetched, t.total_inserted, t.active_chunks)
        if run in last:
            assert s.rate_ema == last[run][1].ema and s.eta_seconds == last[run][1].eta_seconds
    chunk_rates = progress.chunk_throughput_ema(spark, tables).collect()
    assert len(chunk_rates) == len(rates)


def test_time_range_of_feed_and_store(spark, tables):
    times = {event_id: [] for _, _, event_id, *_ in brute.valid_events(tables)}
    for _, _, event_id, ts, _ in brute.valid_events(tables):
        times[event_id].append(ts)
    stored = pq.read_table(f"{tables}/event_store.parquet", columns=["timestamp_ms"]).column(0).to_pylist()
    every = [ts for own in times.values() for ts in own]
    assert {tuple(r) for r in landing.discover_time_range(spark, tables).collect()} == {
        ("feed", min(every), max(every), len(times)),
        ("store", min(stored), max(stored), len(brute.stored_ids(tables)))}
