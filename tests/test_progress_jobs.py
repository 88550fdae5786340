"""Commit-log jobs with recursive or merge semantics, checked with plain-Python loops."""

import datetime as dt
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.plans import progress

from . import brute
from .conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


def distinct_log(tables):
    seen = {}
    for r in pq.read_table(f"{tables}/commit_log.parquet").to_pylist():
        seen.setdefault(r["batch_id"], r)
    return list(seen.values())


def smoothed(samples, start):
    """(batch_id, total, rate, ema) along one series, with the plain loop."""
    out, ema, prev_total, prev_t, total = [], None, 0, start, 0
    for r in sorted(samples, key=lambda r: (r["committed_at"], r["batch_id"])):
        total += r["inserted"]
        if (r["committed_at"] - start).total_seconds() < 1:
            rate = 0.0
        else:
            rate = (total - prev_total) / max(0.001, (r["committed_at"] - prev_t).total_seconds())
            prev_total, prev_t = total, r["committed_at"]
            ema = rate if ema is None else ema + 0.2 * (rate - ema)
        out.append((r["batch_id"], total, rate, ema))
    return out


def check(got, expected):
    assert set(got) == set(expected)
    for k, (total, rate, ema) in expected.items():
        g = got[k]
        assert g[0] == total
        assert g[1] == pytest.approx(rate, rel=1e-9, abs=1e-9)
        assert (g[2] is None and ema is None) or g[2] == pytest.approx(ema, rel=1e-9)


def test_throughput_per_run_and_chunk(spark, tables):
    runs = {r["run_id"]: r["started_at"] for r in pq.read_table(f"{tables}/ingest_runs.parquet").to_pylist()}
    by_run, by_chunk = defaultdict(list), defaultdict(list)
    for r in distinct_log(tables):
        if r["run_id"] in runs:
            by_run[r["run_id"]].append(r)
            by_chunk[(r["run_id"], r["chunk_id"])].append(r)
    expected = {b: (t, rate, e) for run, rows in by_run.items() for b, t, rate, e in smoothed(rows, runs[run])}
    got = {r.batch_id: (r.total_inserted, r.rate, r.ema) for r in progress.throughput_ema(spark, tables).collect()}
    check(got, expected)
    expected = {b: (t, rate, e) for key, rows in by_chunk.items() for b, t, rate, e in smoothed(rows, runs[key[0]])}
    got = {r.batch_id: (r.total_inserted, r.rate, r.ema) for r in progress.chunk_throughput_ema(spark, tables).collect()}
    check(got, expected)
    for r in progress.completion_eta(spark, tables).collect():
        _, total, _, ema = next(x for run_rows in by_run.values() for x in smoothed(run_rows, runs[run_rows[0]["run_id"]])
                                if x[0] == r.batch_id)
        if ema is None or ema <= 0:
            assert r.eta_seconds is None
        elif total >= 3_000_000:
            assert r.eta_seconds == 0
        else:
            assert r.eta_seconds == pytest.approx((3_000_000 - total) / ema, rel=1e-9)


def test_checkpoint_merge_rules(spark, tables):
    log = defaultdict(list)
    for r in distinct_log(tables):
        log[(r["run_id"], r["chunk_id"])].append(r)
    saved = {}
    for r in pq.read_table(f"{tables}/chunk_checkpoints.parquet").to_pylist():
        saved.setdefault((r["run_id"], r["worker_id"]), r)
    expected = {}
    for key in set(log) | set(saved):
        cp = saved.get(key)
        rows = sorted(log.get(key, []), key=lambda r: (r["page_seq"], r["committed_at"], r["batch_id"]))
        new = [r for r in rows if cp is None or r["committed_at"] > cp["updated_at"]]
        if not new:
            expected[key] = (cp["cursor"], cp["last_ts"], cp["fetched_count"], cp["inserted_count"],
                             cp["status"], cp["updated_at"])
            continue
        last_ts = next((r["last_ts"] for r in reversed(new) if r["last_ts"] is not None),
                       cp["last_ts"] if cp else None)
        status = "completed" if any(r["exhausted"] for r in new) else (cp["status"] if cp else "running")
        expected[key] = (new[-1]["next_cursor"], last_ts,
                         (cp["fetched_count"] if cp else 0) + sum(r["fetched"] for r in new),
                         (cp["inserted_count"] if cp else 0) + sum(r["inserted"] for r in new),
                         status, max(r["committed_at"] for r in new))
    got = {(r.run_id, r.worker_id): (r.cursor, r.last_ts, r.fetched_count, r.inserted_count, r.status,
                                     r.updated_at.replace(tzinfo=dt.timezone.utc))
           for r in progress.checkpoint_upsert(spark, tables).collect()}
    assert got == expected


def layout_of(run):
    lo, hi, n = run["range_lo"], run["range_hi"], run["chunk_count"]
    out = []
    for i in range(max(n, 0)):
        start = math.floor(lo + ((hi - lo) / n) * i)
        end = hi + 1 if i == n - 1 else math.floor(lo + ((hi - lo) / n) * (i + 1))
        out.append((run["run_id"], i, start, end))
    return out


def lag_rows(layout, log):
    """The lag report with plain loops: state per chunk, then the arithmetic."""
    by_chunk = defaultdict(list)
    for r in log:
        by_chunk[(r["run_id"], r["chunk_id"])].append(r)
    out = {}
    for run_id, chunk_id, start, end in layout:
        rows = by_chunk.get((run_id, chunk_id), [])
        pages = len({r["page_seq"] for r in rows})
        done = any(r["exhausted"] for r in rows if r["exhausted"] is not None)
        known = [r for r in rows if r["last_ts"] is not None]
        latest = max(known, key=lambda r: (r["page_seq"], r["committed_at"], r["batch_id"]), default=None)
        last = None if latest is None else latest["last_ts"]
        span = end - start
        if done:
            left = 0
        elif last is None:
            left = span
        else:
            left = min(max(last, start), end) - start
        covered = span - left
        status = "completed" if done else ("not_started" if not rows else "running")
        share = covered / span if span > 0 else (1.0 if done else None)
        if done:
            est = 0
        elif covered > 0 and pages > 0:
            est = math.ceil(pages * left / covered)
        else:
            est = None
        out[(run_id, chunk_id)] = (status, pages, last, covered, left, share, est)
    return out


def test_chunk_lag_report_matches_plain_loops(spark, tables):
    runs = pq.read_table(f"{tables}/ingest_runs.parquet").to_pylist()
    layout = [c for run in runs for c in layout_of(run)]
    expected = lag_rows(layout, distinct_log(tables))
    rows = progress.chunk_lag_report(spark, tables).collect()
    got = {
        (r.run_id, r.chunk_id): (r.status, r.pages, r.position_ts, r.covered_ms, r.remaining_ms,
                                 r.covered_share, r.est_pages_left)
        for r in rows
    }
    assert len(rows) == len(got)
    assert set(got) == set(expected)
    for k, want in expected.items():
        g = got[k]
        assert g[:5] == want[:5], k
        assert (g[5] is None and want[5] is None) or g[5] == pytest.approx(want[5], rel=1e-12)
        assert g[6] == want[6], k


def test_throughput_per_event_type_matches_plain_loops(spark, tables):
    from eventide.plans import store

    minutes = defaultdict(int)
    for r in pq.read_table(f"{tables}/event_store.parquet").to_pylist():
        if r["ingested_at"] is None:
            continue
        doc = brute.loads(r["payload"])
        kind = doc.get("type") if isinstance(doc, dict) else None
        at = r["ingested_at"].replace(second=0, microsecond=0)
        minutes[(kind if isinstance(kind, str) else None, at)] += 1
    series = defaultdict(list)
    for (kind, at), n in minutes.items():
        series[kind].append({"committed_at": at + dt.timedelta(minutes=1),
                             "batch_id": int(at.timestamp()), "inserted": n})
    expected = {}
    for kind, samples in series.items():
        start = min(s["committed_at"] for s in samples) - dt.timedelta(minutes=1)
        for batch_id, total, rate, ema in smoothed(samples, start):
            expected[(kind, batch_id)] = (total, rate, ema)
    rows = store.throughput_ema_by_type(spark, tables).select(
        "type", F.unix_seconds("minute").alias("at"), "total_inserted", "rate", "ema"
    ).collect()
    got = {(r.type, r.at): (r.total_inserted, r.rate, r.ema) for r in rows}
    assert len(rows) == len(got)
    check(got, expected)
