"""Benchmark passages in a corpus, found by spaced seeds that tolerate changed words."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.patterns import WORD, once, row_key
from eventide.llm.stage import staged
from eventide.operators.sizing import broadcast_if_small

#: By an item's least number of words: words at a 1 must agree, those at a 0 may differ.
#: Wherever a fifth of such an item's words (or of 25 in a row) have changed, one of its
#: masks still fits between the changes. Shorter items have to occur whole.
SEEDS = {15: ("111011", "11111"), 10: ("11101", "1111"), 5: ("1111", "11011", "11101", "10111")}
#: An overlap is at most so many words long, of which so many in a hundred agree.
STRETCH, PERCENT = 25, 80


def seeds_for(size: int) -> tuple[str, ...]:
    """The masks that find an item of ``size`` words."""
    return next((masks for least, masks in SEEDS.items() if size >= least), ("1" * size,))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"{WORD}+"), F.lit(0))


def seed_hashes(words: Column, seeds: Sequence[str]) -> Column:
    """``array<struct<at, hash>>``: each seed laid on each place of a word array."""
    def lay(marks: Column, seed: str) -> Column:
        kept = [k for k, bit in enumerate(seed) if bit == "1"]
        starts = F.when(F.size(marks) >= len(seed), F.sequence(F.lit(0), F.size(marks) - len(seed)))
        hashed = F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(F.lit(seed), *[F.get(marks, i + k) for k in kept]).alias("hash")))
        return F.coalesce(hashed, F.expr("cast(array() as array<struct<at: int, hash: bigint>>)"))

    marks = F.transform(words, lambda w: F.xxhash64(w))
    return once(marks, lambda m: F.concat(*[lay(m, s) for s in seeds]))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, item_col: str = "item_id", id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``docs`` with ``items``: the benchmark items whose passages they hold, sorted.

    Texts are compared as lower-case words, without punctuation. Where a seed's hash
    agrees, document and item are laid over each other; the document holds the item if
    some stretch of 25 words of it (or all of a shorter item) agrees in 80% of its words.
    So items of fewer than five words must occur unchanged. Those without words are ignored.

    Only hits leave the rows they were found in, and only documents with hits are read
    again. The benchmark's hashes are broadcast when they are few, else joined by a
    shuffle. Null and empty texts hold nothing. Rows that repeat an id, or have none,
    are judged by their own texts. Other columns are kept; one named ``items`` is replaced.
    """
    tests = staged(benchmark.select(F.col(item_col).alias("item"), _words(F.col(text_col)).alias("passage"))
                   .where(F.size("passage") > 0).distinct(), "benchmark-words")
    size = F.least(F.size("passage"), F.lit(max(SEEDS)))  # longer items share their masks
    sizes: dict[tuple[str, ...], list[int]] = {}
    for (n,) in tests.select(size).distinct().collect():
        sizes.setdefault(seeds_for(n), []).append(n)
    seeds = sorted({seed for masks in sizes for seed in masks})

    def laid(some: DataFrame, used: Sequence[str]) -> DataFrame:
        return some.select("item", "passage", F.explode(seed_hashes(F.col("passage"), used)).alias("seed"))

    table = reduce(DataFrame.unionByName, [laid(tests.where(size.isin(own)), masks) for masks, own in sizes.items()] or [laid(tests, SEEDS[15])])
    table = staged(table.select("item", "passage", F.col("seed.at").alias("item_at"), F.col("seed.hash").alias("hash")), "benchmark-seeds")

    keyed = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")).where("text is not null")
    marks = keyed.select("key", F.explode(seed_hashes(_words(F.col("text")), seeds or SEEDS[15])).alias("seed"))
    hits = marks.select("key", F.col("seed.at").alias("at"), F.col("seed.hash").alias("hash")).join(
        broadcast_if_small(table.select("hash", "item", "item_at")), "hash")
    # One row for each way that an item lies on a document, however many seeds agree.
    ways = hits.select("key", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    ways = staged(ways, "benchmark-hits").join(broadcast_if_small(tests), "item")
    per_doc = staged(ways.groupBy("key").agg(F.collect_list(F.struct("item", "passage", "shift")).alias("ways")), "benchmark-ways")

    def holds(words: Column, way: Column) -> Column:
        size = F.size(way["passage"])
        stretch = F.least(size, F.lit(STRETCH))
        agree = F.transform(way["passage"], lambda w, i: F.when(
            (i + way["shift"] >= 0) & F.coalesce(F.get(words, i + way["shift"]) == w, F.lit(False)), 1).otherwise(0))
        return once(agree, lambda a: F.exists(F.sequence(F.lit(1), size - stretch + 1), lambda i: F.aggregate(
            F.slice(a, i, stretch), F.lit(0), lambda x, y: x + y) * 100 >= PERCENT * stretch))

    found = keyed.join(broadcast_if_small(per_doc), "key").select("key", once(_words(F.col("text")), lambda words: F.transform(
        F.filter("ways", lambda way: holds(words, way)), lambda way: way["item"])).alias("items"))
    found = staged(found.where(F.size("items") > 0).groupBy("key").agg(F.array_sort(F.array_distinct(F.first("items"))).alias("items")), "benchmark-found")
    none = F.array().cast(found.schema["items"].dataType)
    return docs.drop("items").withColumn("_key", row_key(id_col, text_col)).join(
        broadcast_if_small(found.withColumnRenamed("key", "_key")), "_key", "left").drop("_key").withColumn("items", F.coalesce("items", none))
