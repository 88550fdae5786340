"""Event-store reports checked against plain-Python computations over the payloads."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from eventide.plans import store

from . import brute
from .conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def rows(tables):
    out = []
    for r in pq.read_table(f"{tables}/event_store.parquet").to_pylist():
        r["doc"] = brute.loads(r["payload"])
        out.append(r)
    return out


def s(doc, *path):
    for p in path:
        if not isinstance(doc, dict):
            return None
        doc = doc.get(p)
    return doc if isinstance(doc, str) else None


def day(ms):
    return dt.date(1970, 1, 1) + dt.timedelta(days=ms // 86_400_000)


def test_with_payload(spark, tables, rows):
    got = {r.event_id: tuple(r)[1:] for r in store.with_payload(spark, tables).collect()}
    for r in rows:
        d = r["doc"]
        amount = d.get("props", {}).get("amount") if isinstance(d, dict) and isinstance(d.get("props"), dict) else None
        amount = float(amount) if isinstance(amount, (int, float)) and not isinstance(amount, bool) else None
        pid = s(d, "id")
        assert got[r["event_id"]] == (pid, pid == r["event_id"], s(d, "type"), s(d, "userId"), s(d, "sessionId"),
                                       s(d, "props", "path"), s(d, "props", "country"), amount)


def test_daily_counts(spark, tables, rows):
    by_type, users = Counter(), defaultdict(set)
    by_user, types = Counter(), defaultdict(set)
    for r in rows:
        key = (day(r["timestamp_ms"]), s(r["doc"], "type"))
        by_type[key] += 1
        if s(r["doc"], "userId") is not None:
            users[key].add(s(r["doc"], "userId"))
        ukey = (s(r["doc"], "userId"), day(r["timestamp_ms"]))
        by_user[ukey] += 1
        if s(r["doc"], "type") is not None:
            types[ukey].add(s(r["doc"], "type"))
    got = {(r.day, r.type): (r.events, r.users) for r in store.event_type_daily_counts(spark, tables).collect()}
    assert got == {k: (v, len(users[k])) for k, v in by_type.items()}
    got = {(r.user_id, r.day): (r.events, r.types) for r in store.user_daily_counts(spark, tables).collect()}
    assert got == {k: (v, len(types[k])) for k, v in by_user.items()}


def test_top_users(spark, tables, rows):
    counts = Counter(s(r["doc"], "userId") for r in rows if s(r["doc"], "userId") is not None)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    got = [(r.rank, r.user_id, r.events, r.share) for r in store.top_users(spark, tables).orderBy("rank").collect()]
    assert got == [(i + 1, u, n, pytest.approx(n / len(rows))) for i, (u, n) in enumerate(ranked)]


def _json_type(v):
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return {str: "string", dict: "object", list: "array"}.get(type(v), "number")


def test_payload_key_profile(spark, tables, rows):
    expected = Counter((k, _json_type(v)) for r in rows if isinstance(r["doc"], dict) for k, v in r["doc"].items())
    got = Counter({(r.key, r.json_type): r.rows for r in store.payload_key_profile(spark, tables).collect()})
    assert got == expected


def _kind(v, present):
    if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
        return "other"
    if isinstance(v, (int, float)):
        if v != math.floor(v):
            return "fractional_number"
        return "ms_number" if v >= 10**12 else "seconds_number"
    if v.isascii() and v.isdigit():
        return "ms_digits" if int(v) >= 10**12 else "seconds_digits"
    return "date_text" if v != "" else "other"


def test_timestamp_encoding_mix(spark, tables, rows):
    expected = Counter(_kind(r["doc"].get("timestamp") if isinstance(r["doc"], dict) else None, True) for r in rows)
    got = Counter({r.kind: r.events for r in store.timestamp_encoding_mix(spark, tables).collect()})
    assert got == expected


def test_store_integrity_check(spark, tables, rows):
    objects = [r for r in rows if isinstance(r["doc"], dict)]
    expected = (
        len(rows), len(rows) - len(objects),
        sum(1 for r in objects if s(r["doc"], "id") != r["event_id"]),
        sum(1 for r in objects if brute.norm_ts(r["doc"].get("timestamp")) != r["timestamp_ms"]),
        sum(1 for r in rows if r["timestamp_ms"] < store.PLAUSIBLE_LO or r["timestamp_ms"] > store.PLAUSIBLE_HI),
    )
    assert tuple(store.store_integrity_check(spark, tables).first()) == expected


def _lags(rows):
    out = defaultdict(list)
    for r in rows:
        ing = r["ingested_at"]
        micros = (ing - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
        out[day(r["timestamp_ms"])].append((micros - r["timestamp_ms"] * 1000) / 1e6)
    return out


def test_lag_quantiles_are_within_one_percent_in_rank(spark, tables, rows):
    lags = _lags(rows)
    for r in store.ingest_lag_quantiles_approx(spark, tables).collect():
        values = sorted(lags[r.day])
        n = len(values)
        assert r.events == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1.0, 0.01 * n)


def test_balanced_bounds(spark, tables, rows):
    out = sorted(store.balanced_chunk_bounds_approx(spark, tables).collect())
    lo, hi = store.PLAUSIBLE_LO, store.PLAUSIBLE_HI
    times = [r["timestamp_ms"] for r in rows if lo <= r["timestamp_ms"] <= hi]
    t = len(times)
    assert out[0].chunk_start_ts == lo and out[-1].chunk_end_ts == hi + 1
    for a, b in zip(out, out[1:]):
        assert a.chunk_end_ts == b.chunk_start_ts and a.chunk_start_ts < b.chunk_start_ts
    biggest_tie = max(Counter(times).values())
    for r in out:
        assert r.events == sum(1 for x in times if r.chunk_start_ts <= x < r.chunk_end_ts)
        if biggest_tie <= max(1, 0.01 * t):
            assert abs(r.events - t / 8) <= max(1, 0.01 * t)
