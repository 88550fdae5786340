"""Benchmark passages in documents against a comparison at every place. Texts are made up."""

import random
import re
from itertools import combinations

import pytest

from eventide.llm.decontaminate import benchmark_overlaps, seeds_for
from tests.conftest import data_dir


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_finds_each_passage_and_nothing_else(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet")
    tests = spark.read.parquet(f"{data_dir(scale)}/benchmark.parquet")
    got = {r.doc_id: r["items"] for r in benchmark_overlaps(docs, tests).collect()}
    items = {r.item_id: words(r.text) for r in tests.collect()}
    want = {}
    for r in docs.collect():
        own = f" {' '.join(words(r.text))} "
        want[r.doc_id] = sorted(i for i, w in items.items() if w and f" {' '.join(w)} " in own)
    assert got == want and any(want.values())


@pytest.mark.parametrize("size", range(1, 26))
def test_a_seed_fits_between_any_changes(size):
    laid = [sum(1 << at + k for k, bit in enumerate(s) if bit == "1") for s in seeds_for(size) for at in range(size - len(s) + 1)]
    for changes in combinations([1 << i for i in range(size)], size // 5):
        changed = sum(changes)
        assert any(not mask & changed for mask in laid)


def test_short_items_with_a_fifth_changed(spark):
    rng = random.Random(5)
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(1, 28)}
    docs = []
    for n, item in items.items():
        for changes, held in ((min(n, 25) // 5, [n]), (n // 5 + 1, [])):
            for _ in range(4):
                at = set(rng.sample(range(n), changes))
                docs.append((len(docs), " ".join(["so", *("other" if i in at else w for i, w in enumerate(item)), "on"]), held))
    docs = [d for d in docs if d[2] or len(d[1].split()) < 27]  # a longer item may agree in one stretch only
    tests = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    rows = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string, held array<long>"), tests).collect()
    assert [r for r in rows if r["items"] != r.held] == [] and len(rows) == len(docs)


def test_changed_words_and_odd_rows(spark):
    item = [f"w{i}" for i in range(30)]
    change = lambda at: " ".join("other" if i in at else w for i, w in enumerate(item))
    texts = [None, "", "before, " + change(()).upper() + "! after", change({4, 9, 14, 19, 24}), change({2, 11, 17, 23}), change(range(0, 30, 3)),
             " ".join(item[:25]), " ".join(item[:18]), "x " * 20000 + change({7}), "a b c d e f", "a b c x e f", "one two"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(2, "none"), (None, texts[2])], "doc_id long, text string")
    tests = spark.createDataFrame([(7, change(())), (7, change(())), (8, "a b c d e"), (9, "one two"), (10, None), (None, change(()))], "item_id long, text string")
    rows = benchmark_overlaps(docs.selectExpr("*", "1 as key", "2 as items", "3 as item"), tests.where("item_id is not null")).collect()
    assert sorted((r.doc_id, r["items"]) for r in rows if r.doc_id is not None and r["items"]) == [(2, [7]), (3, [7]), (4, [7]), (6, [7]), (8, [7]), (9, [8]), (10, [8]), (11, [9])]
    assert len(rows) == 14 and [r["items"] for r in rows if r.doc_id is None] == [[7]]
    assert benchmark_overlaps(docs.limit(0), tests).collect() == []
    assert all(r["items"] == [] for r in benchmark_overlaps(docs, tests.limit(0)).collect())
