"""A plain-Python statement of the landed-page rules, for checking the Spark jobs.

It parses every body with the standard ``json`` module (a repeated key keeps its last
value) and walks pages and items in loops; it is slow and only meant for small tables.
"""

from __future__ import annotations

import datetime as dt
import email.utils
import json
import math
import re

import pyarrow.parquet as pq

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _reject_constant(name):
    raise ValueError(name)


def loads(text):
    try:
        return json.loads(text, parse_constant=_reject_constant) if text is not None else None
    except ValueError:
        return None


def norm_ts(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        f = math.floor(v)
        r = f * 1000 if f < 10**12 else f
        return r if -(2**63) <= r < 2**63 else None
    if not isinstance(v, str) or v == "":
        return None
    if re.fullmatch(r"[0-9]+", v):
        f = int(v)
        r = f * 1000 if f < 10**12 else f
        return r if r < 2**63 else None
    if re.match(r"^\d{4}-\d{2}", v):
        try:
            d = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
        except ValueError:
            return None
        d = d if d.tzinfo else d.replace(tzinfo=dt.timezone.utc)
        return (d - EPOCH) // dt.timedelta(milliseconds=1)
    try:
        d = email.utils.parsedate_to_datetime(v)
    except (TypeError, ValueError, IndexError):
        return None
    return (d - EPOCH) // dt.timedelta(milliseconds=1)


def pages(tables_dir):
    seen = {}
    for r in pq.read_table(f"{tables_dir}/feed_pages.parquet").to_pylist():
        seen.setdefault(r["page_id"], r)
    return list(seen.values())


def normalize(body):
    doc = loads(body)
    invalid = ("invalid", [], False, None, None)
    if not isinstance(doc, dict):
        return invalid

    def obj(x):
        return x if isinstance(x, dict) else {}

    def true(x):
        return x is True

    def text(x):
        return x if isinstance(x, str) else None

    def integer(x):
        return x if isinstance(x, int) and not isinstance(x, bool) else None

    data = doc.get("data")
    if isinstance(data, dict) and isinstance(data.get("data"), list):
        p = obj(data.get("pagination"))
        return ("nested", data["data"], true(p.get("hasMore")), text(p.get("nextCursor")),
                integer(obj(data.get("meta")).get("total")))
    if isinstance(data, list):
        total = integer(obj(doc.get("meta")).get("total"))
        if isinstance(doc.get("pagination"), dict):
            p = doc["pagination"]
            return "paginated", data, true(p.get("hasMore")), text(p.get("nextCursor")), total
        return "flat", data, true(doc.get("hasMore")), text(doc.get("nextCursor")), total
    return invalid


def items(tables_dir):
    """(page, pos, item) for every fetched item: an object with a string id."""
    out = []
    for p in pages(tables_dir):
        for i, it in enumerate(normalize(p["body"])[1]):
            if isinstance(it, dict) and isinstance(it.get("id"), str):
                out.append((p, i, it))
    return out


def valid_events(tables_dir):
    """(page, pos, id, ts, item) of every valid fetched item."""
    out = []
    for p, i, it in items(tables_dir):
        ts = norm_ts(it.get("timestamp"))
        if it["id"] != "" and ts is not None:
            out.append((p, i, it["id"], ts, it))
    return out


def winners(events):
    """First arrival per id among (page, pos, id, ts, item) rows."""
    best = {}
    for e in events:
        key = (e[0]["fetched_at"], e[0]["page_id"], e[1])
        if e[2] not in best or key < best[e[2]][0]:
            best[e[2]] = (key, e)
    return {k: v[1] for k, v in best.items()}


def kept_by_load(tables_dir):
    """Valid events of usable pages inside their chunk (any time without a run)."""
    out = []
    for e in valid_events(tables_dir):
        p = e[0]
        if p["http_status"] != 200 or normalize(p["body"])[0] == "invalid":
            continue
        lo, hi = p["chunk_start_ts"], p["chunk_end_ts"]
        if p["run_id"] is None or (lo is not None and hi is not None and lo <= e[3] < hi):
            out.append(e)
    return out


def stored_ids(tables_dir):
    return set(pq.read_table(f"{tables_dir}/event_store.parquet", columns=["event_id"])
               .column(0).to_pylist())
