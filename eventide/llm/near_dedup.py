"""Near-duplicate groups by circulant MinHash, banding and exact Jaccard checks."""

from __future__ import annotations

from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide import session
from eventide.llm.bloom import likely_in
from eventide.llm.components import connected_components
from eventide.llm.stage import arrow_map, batch_limits, staged
from eventide.llm.words import mix, shingle_sets

#: Size of the circle that the second permutation runs over.
CIRCLE = 1 << 22
#: A pair at similarity 0.8 shares no band once in four million times.
BANDS, ROWS = 50, 6
#: Bits of each signature coordinate that are compared before any text is read.
PLANES = 2
#: Parities that tell sets apart before any text is read; a power of two.
PARITIES = 512
#: Megabytes of text that a task takes up at once.
BATCH_MB = 4


@lru_cache(maxsize=1)
def _circle(coordinates: int, seed: int) -> np.ndarray:
    """Row ``p`` holds the second permutation's values from ``p`` on, one per shift."""
    ring = np.random.default_rng(seed).permutation(CIRCLE).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ring, ring[:coordinates]]), coordinates)


def signature(shingles: np.ndarray, coordinates: int, seed: int = 7) -> np.ndarray:
    """The circulant MinHash signature of a non-empty set of shingle hashes.

    The first permutation places each shingle on a circle. Coordinate ``k`` is the
    least value of the second permutation, shifted by ``k`` places, over the set.
    """
    places = (mix(shingles ^ np.uint64(seed)) % np.uint64(CIRCLE)).astype(np.int64)
    ring, out = _circle(coordinates, seed), np.full(coordinates, CIRCLE, np.uint32)
    for i in range(0, len(places), 256):
        np.minimum(out, ring[places[i:i + 256]].min(axis=0), out=out)
    return out


def band_keys(sig: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key per band; bands at different places never share a key by design."""
    parts, key = sig.reshape(bands, -1).astype(np.uint64), np.arange(1, bands + 1, dtype=np.uint64)
    for column in parts.T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def sketch(sig: np.ndarray) -> np.ndarray:
    """The lowest ``PLANES`` bits of every coordinate, as one row of bits for each of them."""
    words = -(-len(sig) // 64)
    planes = np.zeros((PLANES, words * 64), bool)
    planes[:, :len(sig)] = sig >> np.arange(PLANES, dtype=np.uint32)[:, None] & 1
    return np.packbits(planes, axis=1, bitorder="little").view(np.int64).reshape(-1)


def _close(a: str, b: str, coordinates: int, percent: int) -> Column:
    """Whether two sketches may be those of sets with a similarity of ``percent`` / 100.

    Coordinates agree as often as the sets are alike, and by chance. Five standard
    deviations are allowed, so one link in some three million is lost.
    """
    words = -(-coordinates // 64)
    differ = lambda i: F.bit_count(reduce(Column.bitwiseOR, (
        F.col(a)[plane * words + i].bitwiseXOR(F.col(b)[plane * words + i]) for plane in range(PLANES))))
    apart = (1 - percent / 100) * (1 - 2.0 ** -PLANES)
    most = coordinates * apart + 5 * (coordinates * apart * (1 - apart)) ** 0.5
    return reduce(Column.__add__, (differ(i) for i in range(words))) <= int(most)


def parities(shingles: np.ndarray) -> np.ndarray:
    """Shingles are dealt into ``PARITIES`` bins; one bit for each that has an odd number of them."""
    bins = (shingles & np.uint64(PARITIES - 1)).astype(np.int64)
    return np.packbits(np.bincount(bins, minlength=PARITIES) & 1, bitorder="little").view(np.int64)


def _overlap(a: str, b: str, size: Column, percent: int) -> Column:
    """Whether sets with these parities, of ``size`` shingles together, can be similar enough.

    Each bin whose parity differs holds a shingle that only one of the sets has, so no link
    is lost. Large sets differ in more shingles than there are bins and always pass.
    """
    differ = reduce(Column.__add__, (F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(PARITIES // 64)))
    return differ * (100 + percent) <= size * (100 - percent)


def _mark(key: str) -> Column:
    """The upper 32 bits of a bucket's key."""
    return F.shiftright(key, 32).cast("int")


def _signatures(words: int, bands: int, rows: int):
    def fn(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, marks, keys, sketches, odd = [], [], [], [], []
        for s in shingle_sets(batch.column(1), words):
            sizes.append(len(s))
            # The set's own fingerprint: equal sets have equal ones.
            marks.append(np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).tobytes())
            sig = signature(s, bands * rows) if len(s) else None
            keys.append(None if sig is None else band_keys(sig, bands))
            sketches.append(None if sig is None else sketch(sig))
            odd.append(None if sig is None else parities(s))
        lists = [pa.array(x, pa.list_(pa.int64())) for x in (keys, sketches, odd)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()), *lists],
                                          names=["id", "n", "mark", "keys", "sketch", "odd"])
    return fn


def _linked(words: int, percent: int):
    def fn(batch: pa.RecordBatch) -> pa.RecordBatch:
        hub_texts = batch.column(3).dictionary_encode()
        hubs = shingle_sets(hub_texts.dictionary, words)
        keep = []
        for mine, hub in zip(shingle_sets(batch.column(2), words), hub_texts.indices.to_pylist()):
            both = len(np.intersect1d(mine, hubs[hub], assume_unique=True))
            keep.append(100 * both >= percent * (len(mine) + len(hubs[hub]) - both))
        return batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return fn


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    spark = pairs.sparkSession
    kind = dict(pairs.dtypes)["a"]

    def text_of(side: str) -> DataFrame:
        own = likely_in(texts, pairs.select(F.col(side).alias("id")).distinct(), "id")
        return own.select(F.col("id").alias(side), F.col("text").alias(f"{side}_text"))

    with batch_limits(spark, BATCH_MB):
        both = pairs.join(text_of("a"), "a").join(text_of("b"), "b").select("a", "b", "a_text", "b_text")
        return staged(arrow_map(both, _linked(words, percent), f"a {kind}, b {kind}"), "near-links")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (id, component) with components joined that a link connects.

    Each component goes to the smallest one it has a link to, and on to where that one
    and the next go. Longer chains stay apart, which costs comparisons but no links.
    """
    hooks = staged(_between(groups, links).groupBy("a").agg(F.min("b").alias("b")), "near-hooks")
    ends = hooks
    for _ in range(2):
        after = hooks.select(F.col("a").alias("b"), F.col("b").alias("next"))
        ends = ends.join(after, "b", "left").select("a", F.coalesce("next", "b").alias("b"))
    moved = groups.join(ends.select(F.col("a").alias("component"), "b"), "component", "left")
    return moved.select("id", F.coalesce("b", "component").alias("component"))


def _between(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The links between different components, the larger component as ``a``."""
    side = lambda end: groups.select(F.col("id").alias(end), F.col("component").alias(f"{end}_in"))
    both = links.join(side("a"), "a").join(side("b"), "b").where("a_in != b_in")
    return both.select(F.greatest("a_in", "b_in").alias("a"), F.least("a_in", "b_in").alias("b"))


def _meetings(inside: DataFrame, outlines: DataFrame, others: DataFrame, alike: Column) -> DataFrame:
    """Pairs ``(a, b)`` that share a bucket, are ``alike`` and not in one component, each once.

    Alike texts share a dozen buckets. They are paired in the one with the smallest mark, so
    each place carries the marks of all buckets that its document is in. A pair is lost if two
    other buckets of theirs happen to have one mark below that: about one in 25 million.
    """
    marks = staged(inside.groupBy("id").agg(F.collect_list(_mark("key")).alias("marks")), "near-marks")
    other = inside.select("key", F.col("id").alias("b"), F.col("component").alias("b_component")).join(
        others.join(marks.toDF("b", "other_marks"), "b"), "b")
    first = _mark("key") == F.array_min(F.array_intersect("marks", "other_marks"))
    # Two that both stand outside meet twice; once is enough.
    pairs = inside.where("component != main").join(outlines.join(marks, "id"), "id").join(other, "key").where(
        "component != b_component and (b_component = main or id > b)").where(alike & first)
    return pairs.select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80,
    bands: int = BANDS, rows: int = ROWS,
) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked when their sets of ``words``-word shingles (A-Z lowered)
    have a Jaccard similarity of ``percent`` / 100 or more. A component is what links
    connect; its id is its smallest document id, and that document is kept.

    Documents with equal sets count as one until the end. The others meet in the bands
    of their circulant MinHash signatures. Comparing all members of a large group with
    each other is avoided without losing a link: in turns, each document is compared with
    those it shares most buckets with among the buckets' hubs, which are members of
    their largest known components; what still stands outside is then compared with
    every member of its buckets. Texts are read only for pairs whose sizes, signatures and
    parities allow a link.

    Null and empty texts, and texts of white space, have no shingles and link to
    nothing. Rows that repeat an id are one document, whose text is the greatest of
    theirs. Rows without an id are left out. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    kind = dict(texts.dtypes)["id"]
    with batch_limits(spark, BATCH_MB):
        signs = staged(arrow_map(texts, _signatures(words, bands, rows),
                                 f"id {kind}, n long, mark binary, keys array<long>, sketch array<long>, odd array<long>"), "near-signatures")
    if signs.groupBy("id").count().where("count > 1").limit(1).count():
        one = texts.groupBy("id").agg(F.max("text").alias("text"))
        return near_duplicates(staged(one, "near-texts"), "id", "text", words, percent, bands, rows).withColumnRenamed("id", id_col)

    # Documents with equal sets are one class, shown by its smallest id.
    classes = staged(signs.where("n > 0").groupBy("mark", "n").agg(F.min("id").alias("rep")), "near-classes")
    firsts = signs.select("id", "keys").join(classes.select(F.col("rep").alias("id")), "id", "left_semi")
    slots = firsts.select("id", F.explode("keys").alias("key"))
    shared = slots.groupBy("key").count().where("count > 1").select("key")
    members = staged(slots.join(shared, "key"), "near-buckets")
    total = members.count()

    asked = spark.createDataFrame([], f"a {kind}, b {kind}")
    links, turn, last_open = asked, 0, None
    groups = staged(members.select("id", F.col("id").alias("component")).distinct(), "near-groups")
    # What is known of the sets that share a bucket. Only pairs carry it, not every place in a bucket.
    outlines = staged(signs.select("id", "n", "sketch", "odd").join(groups.select("id"), "id", "left_semi"), "near-outlines")
    others = outlines.toDF("b", "m", "other_sketch", "other_odd")
    alike = (F.least("n", "m") * 100 >= F.greatest("n", "m") * percent) & _overlap(
        "odd", "other_odd", F.col("n") + F.col("m"), percent) & _close("sketch", "other_sketch", bands * rows, percent)
    while total:
        placed = members.join(groups, "id")
        sizes = placed.groupBy("key", "component").count()
        largest = sizes.groupBy("key").agg(
            F.max(F.struct("count", "component")).alias("top"), F.sum("count").alias("all")
        ).where("`all` > top.count").select("key", F.col("top.component").alias("main"), (F.col("all") - F.col("top.count")).alias("out"), "all")
        largest = staged(largest, "near-open")
        # Comparisons that comparing everything outside with everything would take.
        still = largest.agg(F.sum(F.col("out") * F.col("all"))).first()[0] or 0
        if not still:
            break
        inside = placed.join(largest.select("key", "main"), "key")
        outside = inside.where("component != main")
        final = turn and (still <= 2 * total or turn > 1 and still > 0.8 * last_open)
        if final:
            pairs = _meetings(inside, outlines, others, alike)
        else:
            hub = inside.where("component = main").groupBy("key").agg(F.min_by("id", F.xxhash64("id", F.lit(turn))).alias("b"))
            met = outside.join(hub, "key").groupBy("id", "b").count().join(outlines, "id").join(others, "b").where(alike)
            # A document meets at most one hub per band; with each turn it is compared with one more.
            best = F.slice(F.sort_array(F.collect_list(F.struct("count", "b")), asc=False), 1, turn + 1)
            before = asked.toDF("id", "b").union(asked.select("b", "a"))
            pairs = met.join(before, ["id", "b"], "left_anti").groupBy("id").agg(best.alias("best")).select(
                "id", F.explode("best.b").alias("b"))
            pairs = pairs.select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")).distinct()
        pairs = staged(pairs.join(asked, ["a", "b"], "left_anti"), "near-pairs")
        asked = asked.unionByName(pairs)
        links = links.unionByName(_confirmed(pairs, texts, words, percent))
        if final:
            break
        groups, turn, last_open = staged(_merged(groups, links), "near-groups"), turn + 1, still

    if turn:
        whole = connected_components(_between(groups, links)).toDF("component", "whole")
        groups = groups.join(whole, "component", "left").select("id", F.coalesce("whole", "component").alias("component"))
    of_class = classes.join(groups.withColumnRenamed("id", "rep"), "rep", "left").select(
        "mark", "n", F.coalesce("component", "rep").alias("component"))
    found = signs.drop("keys", "sketch", "odd").join(of_class, ["mark", "n"], "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                        (F.col("id") == component).alias("kept"))
