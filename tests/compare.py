"""Order-insensitive comparison of Spark results with reference rows."""

from __future__ import annotations

import calendar
import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("feed_pages", "commit_log", "chunk_checkpoints", "ingest_runs", "event_store")


def canon(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            return ("ts", calendar.timegm(v.timetuple()) * 1_000_000 + v.microsecond)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if hasattr(v, "item"):
        return canon(v.item())
    return v


def canon_rows(rows) -> Counter:
    return Counter(tuple(canon(x) for x in r) for r in rows)


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def assert_same(spark_df, expected_rows, columns=None):
    cols = columns or spark_df.columns
    got = canon_rows(spark_df.select(*cols).collect())
    exp = canon_rows(expected_rows)
    missing, extra = exp - got, got - exp
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}"
    )
