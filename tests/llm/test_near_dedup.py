"""Near-duplicate groups against a comparison of all pairs."""

import re

import pytest
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.near_dedup import near_duplicates
from tests.conftest import data_dir


def shingles(text, words):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    if len(found) < words:
        return {tuple(found)} if found else set()
    return set(zip(*[found[k:] for k in range(words)]))


def expected(rows, words=2, percent=80):
    """(id, set size, smallest id reachable) by comparing everything with everything."""
    sets = {i: shingles(t, words) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            x, y = sets[a], sets[b]
            if min(len(x), len(y)) * 100 >= percent * max(len(x), len(y), 1) and 100 * len(x & y) >= percent * len(x | y):
                group[max(root(a), root(b))] = min(root(a), root(b))
    return {(i, len(s), root(i), root(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_groups_equal_a_comparison_of_all_pairs(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet")
    got = {tuple(r) for r in near_duplicates(docs, words=2).collect()}
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_a_chain_of_small_edits_is_one_group(spark):
    # Made up for the test: each text changes the next three words of the one before.
    words = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(40):
        rows.append((100 - i, " ".join(words)))
        for k in range(3):
            words[(3 * i + k) % 60] = f"x{i}_{k}"
    rows += [(200, None), (201, ""), (202, " \t\n"), (203, "One"), (204, "one"), (205, "two"), (206, "word " * 30000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n", "2 as id", "3 as component")
    got = {tuple(r) for r in near_duplicates(docs, words=2).collect()}
    assert got == expected(rows)
    assert {r[2] for r in got if r[0] <= 100} == {61}


def test_empty_table_and_repeated_ids(spark):
    kind = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], kind)).collect() == []
    rows = near_duplicates(spark.createDataFrame([(1, "a b"), (1, "a c"), (2, "a c"), (None, "a c")], kind)).collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 1, True), (2, 1, 1, False)]


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(300)] + [(500, 400), (400, 400), (None, 3), (7, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "x long, y long")).collect()))
    assert got == {i: 0 for i in range(301)} | {400: 400, 500: 400}


def test_sketches_keep_links_and_drop_half_alike_pairs(spark):
    import numpy as np

    from eventide.llm.near_dedup import _close, signature, sketch

    rng, rows = np.random.default_rng(5), []
    for alike in (50, 60, 80):
        for _ in range(300):
            n = int(rng.integers(50, 400))
            shared = 2 * n * alike // (100 + alike) + 1  # so that the similarity is at least ``alike``
            pool = rng.integers(0, 1 << 63, 2 * n).astype(np.uint64)
            rows.append((alike, *(sketch(signature(s, 300)).tolist() for s in (pool[:n], np.concatenate([pool[:shared], pool[n:2 * n - shared]])))))
    pairs = spark.createDataFrame(rows, "alike int, a array<long>, b array<long>")
    passed = dict(pairs.where(_close("a", "b", 300, 80)).groupBy("alike").count().collect())
    assert passed[80] == 300 and passed.get(50, 0) == 0 and passed.get(60, 0) < 60


def test_texts_are_read_for_few_pairs_of_a_large_group_of_looser_copies(spark, monkeypatch):
    from random import Random

    from eventide.llm import near_dedup

    # Made up for the test: copies of one text that are some 70% alike, and two closer ones.
    rng, base, rows = Random(3), [f"w{i}" for i in range(301)], []
    for i in range(60):
        changed = {k: f"x{i}_{k}" for k in rng.sample(range(301), 13)}
        rows.append((i, " ".join(changed.get(k, word) for k, word in enumerate(base))))
    rows += [(100 + i, f"{rows[i][1]} and more") for i in (7, 30)]
    read, confirmed = [], near_dedup._confirmed

    def counted(pairs, *rest):
        read.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(near_dedup, "_confirmed", counted)
    got = {tuple(r) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=2).collect()}
    assert got == expected(rows)
    assert sum(read) < 200  # of 1891


def test_parities_keep_every_link(spark):
    import numpy as np

    from eventide.llm.near_dedup import _overlap, parities

    rng, rows = np.random.default_rng(5), []
    for n in (1, 2, 9, 90, 900, 9000):
        for _ in range(50):
            pool = rng.integers(0, 1 << 63, 2 * n).astype(np.uint64)
            shared = -(-8 * n // 9)  # the fewest that two sets of n share at a similarity of 0.8
            rows.append((2 * n, parities(pool[:n]).tolist(), parities(np.concatenate([pool[:shared], pool[n:2 * n - shared]])).tolist()))
    pairs = spark.createDataFrame(rows, "n long, a array<long>, b array<long>")
    assert pairs.where(_overlap("a", "b", F.col("n"), 80)).count() == len(rows)


def test_a_pair_that_shares_many_buckets_is_compared_once(spark):
    from eventide.llm.near_dedup import _meetings

    # Documents 1 and 2 are one component, the main one of every bucket; 3 and 4 stand outside.
    groups, buckets = {1: 1, 2: 1, 3: 3, 4: 4}, {-7: (1, 2, 3, 4), 5: (1, 2, 3, 4), 6: (1, 2, 3), 9: (3, 4, 1), 11: (2, 4)}
    inside = spark.createDataFrame([(key << 40, i, groups[i], 1) for key, ids in buckets.items() for i in ids], "key long, id long, component long, main long")
    known = spark.createDataFrame([(i, 10) for i in groups], "id long, n long")
    pairs = _meetings(inside, known, known.toDF("b", "m"), F.col("n") == F.col("m"))
    assert sorted(map(tuple, pairs.collect())) == [(3, 1), (3, 2), (4, 1), (4, 2), (4, 3)]
