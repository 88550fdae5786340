"""Exact duplicates against reference SQL, a plain loop and forced collisions."""

import hashlib
import re

import duckdb
import numpy as np
import pytest

from eventide.llm.exact_dedup import CHUNK, FIELDS, chunk_hash, combine, exact_duplicates, fingerprint
from eventide.llm.sql import EXACT_DUPLICATES
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_the_reference_sql(spark, scale):
    path = f"{data_dir(scale)}/documents.parquet"
    con = duckdb.connect()
    con.execute(f"create view documents as from read_parquet('{path}')")
    assert {tuple(r) for r in exact_duplicates(spark.read.parquet(path)).collect()} == set(con.execute(EXACT_DUPLICATES).fetchall())


def plain(rows):
    low = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for i, t in rows}
    same = {i: [j for j in low if low[j] == t] for i, t in low.items()}
    return {(i, max(same[i]), len(same[i]), i == max(same[i]), hashlib.sha256(t.encode()).hexdigest()) for i, t in low.items()}


def test_colliding_fingerprints_are_told_apart(spark):
    # With a modulus of 3 nearly all texts of one length share a fingerprint.
    rows = [(i, f"Text {i % 7}") for i in range(60)] + [(90, None), (91, ""), (92, "É"), (93, "é"), (94, "x" * 3 * CHUNK), (95, "X" * 3 * CHUNK)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as lead", "3 as mark")
    assert {tuple(r) for r in exact_duplicates(docs, fields=((3, 1),)).collect()} == plain(rows)


def test_repeated_rows_and_empty_table(spark):
    kind = "doc_id long, text string"
    assert exact_duplicates(spark.createDataFrame([], kind)).collect() == []
    got = exact_duplicates(spark.createDataFrame([(1, "a"), (1, "A"), (1, "b"), (2, "a"), (None, "a")], kind))
    assert sorted(r[:4] for r in map(tuple, got.collect())) == [(1, 1, 1, True), (1, 2, 3, False), (2, 2, 3, True)]


def test_chunks_combine_in_any_grouping():
    data = np.random.default_rng(1).integers(0, 256, 4 * CHUNK + 17, dtype=np.uint8)
    for field in FIELDS:
        a, b, c = (chunk_hash(x, field) for x in (data[:50], data[50:99], data[99:130]))
        assert combine(combine(a, b, field), c, field) == combine(a, combine(b, c, field), field) == chunk_hash(data[:130], field)
        value = 0
        for x in data.tolist():
            value = (value * field[1] + x + 1) % field[0]
        assert fingerprint(data, (field,)) == [value]


def test_the_filter_keeps_every_row_with_a_partner(spark):
    from eventide.llm.bloom import likely_in

    rows = spark.range(20_000).selectExpr("cast(id as string) as id", "id as n")
    keys = rows.where("n % 50 = 7").select("id")
    kept = {r.id for r in likely_in(rows, keys, "id").collect()}
    assert {r.id for r in keys.collect()} <= kept and len(kept) < 1500
    assert likely_in(rows, keys.limit(0), "id").count() == 0 and likely_in(rows.limit(0), keys, "id").count() == 0
