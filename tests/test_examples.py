"""Small hand-made inputs with known answers, including odd values."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from eventide.functions.timestamps import timestamp_encoding
from eventide.operators import pages as P

TIMESTAMP_CASES = [
    ("1768000000000", 1768000000000),
    ('"1768000000000"', 1768000000000),
    ("1768000000", 1768000000000),
    ('"1768000000"', 1768000000000),
    ('"2026-01-10T00:00:00.000Z"', 1768003200000),
    ("1768000000000.7", 1768000000000),
    ("1768000000.9", 1768000000000),
    ("999999999999", 999999999999000),
    ("1000000000000", 1000000000000),
    ("0", 0),
    ("-1.5", -2000),
    ('"2026"', 2026000),
    ('"2026-01-10"', 1768003200000),
    ('"2026-01-10T02:00:00+02:00"', 1768003200000),
    ('"2026-01-10T00:00Z"', 1768003200000),
    ('"Sat, 10 Jan 2026 00:00:00 GMT"', 1768003200000),
    ('""', None),
    ("null", None),
    ('"not-a-date"', None),
    ('"12:30:00"', None),
    ('"2026-13-45T00:00:00Z"', None),
    ("true", None),
    ("[1]", None),
    ('{"a":1}', None),
    ('"99999999999999999999999"', None),
    ("1e30", None),
]


def test_missing_timestamp_is_null(spark):
    df = spark.createDataFrame([('{"id":"a"}',)], "item string").select(F.try_parse_json("item").alias("item"))
    assert P.with_timestamps(df).first().timestamp_ms is None


def test_timestamp_encodings(spark):
    cases = [("1768000000000", "ms_number"), ("1768000000", "seconds_number"),
             ("1768000000.5", "fractional_number"), ('"1768000000000"', "ms_digits"),
             ('"1768000000"', "seconds_digits"), ('"2026-01-10"', "date_text"),
             ('""', "other"), ("true", "other"), ("null", "other")]
    df = spark.createDataFrame(cases, "raw string, kind string")
    got = df.select("kind", timestamp_encoding(F.try_parse_json("raw")).alias("k")).collect()
    assert all(r.kind == r.k for r in got)


E = '{"id":"e1","timestamp":1768500000000}'
ENVELOPES = [
    ('{"data":[%s],"hasMore":true,"nextCursor":"abc123"}' % E, "flat", 1, True, "abc123", None),
    ('{"data":{"data":[%s],"pagination":{"hasMore":false,"nextCursor":null},"meta":{"total":3000000}}}' % E,
     "nested", 1, False, None, 3000000),
    ('{"data":[%s],"pagination":{"hasMore":true,"nextCursor":"xyz"},"meta":{"total":5000}}' % E,
     "paginated", 1, True, "xyz", 5000),
    ("null", "invalid", 0, False, None, None),
    ("", "invalid", 0, False, None, None),
    ("[]", "invalid", 0, False, None, None),
    ('{"data":null}', "invalid", 0, False, None, None),
    ('{"data":[%s,{"noId":true},%s],"hasMore":false}' % (E, E), "flat", 3, False, None, None),
    ('{"data":[%s],"pagination":{},"hasMore":true,"total":9}' % E, "paginated", 1, False, None, None),
    ('{"data":[{"id":7},null,3,[1]],"hasMore":"true","nextCursor":5}', "flat", 4, False, None, None),
    ('{"data":[%s],"hasMore":true,"hasMore":false}' % E, "flat", 1, False, None, None),
    ('{"data":[%s' % E, "invalid", 0, False, None, None),
]


def _pages(spark, bodies):
    rows = [(i, "r", 0, 0, 2**62, i, None, 200, dt.datetime(2026, 1, 1), b)
            for i, b in enumerate(bodies)]
    from eventide.sources.landed import FEED_PAGES_SCHEMA
    return spark.createDataFrame(rows, FEED_PAGES_SCHEMA)


def test_envelopes(spark):
    norm = P.normalize_pages(_pages(spark, [e[0] for e in ENVELOPES])).collect()
    got = {r.page_id: (r.shape, r.item_count, r.has_more, r.next_cursor, r.total) for r in norm}
    for i, (_, *expected) in enumerate(ENVELOPES):
        assert got[i] == tuple(expected), ENVELOPES[i][0]


def test_fetched_items_skip_non_objects_and_non_string_ids(spark):
    body = '{"data":[{"id":7},null,3,[1],{"id":""},{"noId":1},{"id":"a","timestamp":"x"},{"id":" A"}]}'
    fetched = P.explode_events(P.normalize_pages(_pages(spark, [body]))).collect()
    assert [(r.pos, r.event_id) for r in sorted(fetched, key=lambda r: r.pos)] == [(4, ""), (6, "a"), (7, " A")]


def test_events_keep_the_raw_payload(spark):
    body = ('{"data":[{"id":"a","timestamp":1768000000000,"data":{"k":[1,2]}},'
            '{"id":"b","timestamp":"2026-01-10T00:00:00.000Z"},{"id":"","timestamp":1},'
            '{"id":"c","timestamp":"not-a-date"}]}')
    ev = P.to_events(P.explode_events(P.normalize_pages(_pages(spark, [body])))).collect()
    got = {r.event_id: (r.timestamp_ms, json.loads(r.payload)) for r in ev}
    assert set(got) == {"a", "b"}
    assert got["a"][1]["data"] == {"k": [1, 2]}
    assert got["b"][0] == 1768003200000


def T_b64(text):
    import base64
    return base64.urlsafe_b64encode(text.encode()).decode().rstrip("=")
