"""Ranked documents against scores of every document for every item."""

import math
import re
from collections import Counter

import pytest

from eventide.llm.jobs import benchmark_matches
from eventide.llm.lexical_search import search
from tests.conftest import data_dir


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def expected(docs, items, k=10):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    total, tokens = len(counts), sum(n for *_, n in counts)
    held = Counter(term for _, c, _ in counts for term in c)
    rows = set()
    for item, text in items:
        scores = []
        for i, c, n in counts:
            length = 10 + 90 * n * total // tokens
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, i))
        rows |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_best_documents_of_every_benchmark_item(spark, scale):
    docs, items = (spark.read.parquet(f"{data_dir(scale)}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    got = benchmark_matches(spark, data_dir(scale))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in got.collect()} == expected([(r.doc_id, r.text) for r in docs], [(r.item_id, r.text) for r in items])


# Made up for the test: many equal texts, so that ids decide, and words that every text has.
DOCS = [(f"d{i:03}", ["the cat", "the dog sat", "The the THE", "a rare finding the", "été the cat cat", None, "", "..."][i % 8], "x", i)
        for i in range(200)]
ITEMS = [(1, "the cat sat"), (2, "rare ÉTÉ été"), (3, None), (4, ""), (5, "unheard of"), (None, "dog"), (6, "the"), (7, "cat cat cat dog")]


@pytest.mark.parametrize("k", [1, 3, 500])
def test_ties_repeats_and_odd_rows(spark, k):
    docs = spark.createDataFrame(DOCS + [(None, "the cat sat", None, None)], "doc_id string, text string, item_id string, score int").repartition(5)
    items = spark.createDataFrame(ITEMS * 2, "item_id int, text string")
    want = expected([(i, t) for i, t, *_ in DOCS], ITEMS, k)
    assert {tuple(r) for r in search(docs, items, k).collect()} == want
    assert {tuple(r) for r in search(docs, items, k, terms_per_pass=3).collect()} == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id int, item_id int, text string")
    some = spark.createDataFrame([(1, 1, "text")], "doc_id int, item_id int, text string")
    assert search(none, some).collect() == search(some, none).collect() == []
