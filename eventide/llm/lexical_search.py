"""The documents that match short texts best, scored term by term from the rarest on."""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide import session
from eventide.llm.stage import arrow_map, batch_limits, staged
from eventide.llm.words import MARKS, word_hashes

#: Terms of the searched texts that one pass over the documents looks up, about.
TERMS_PER_PASS = 500_000


class Postings:
    """Where the asked terms occur in a batch of documents, and what each place is worth."""

    def __init__(self, texts: pa.Array, asked: np.ndarray):
        """``asked`` are sorted term hashes; their places in it number the terms."""
        hashes, bounds = word_hashes(texts, gaps=MARKS)
        self.lengths = np.diff(bounds)
        term = np.minimum(np.searchsorted(asked, hashes), len(asked) - 1)
        hit = asked[term] == hashes
        doc = np.repeat(np.arange(len(texts)), self.lengths)[hit]
        pairs, self.times = np.unique(term[hit] * len(texts) + doc, return_counts=True)
        term, self.docs = np.divmod(pairs, len(texts))
        self.starts = np.searchsorted(term, np.arange(len(asked) + 1))

    def score(self, weights: np.ndarray, documents: int, tokens: int) -> None:
        """Set what each posting adds to its document's score, in whole numbers."""
        length = 10 + 90 * self.lengths[self.docs] * documents // max(1, tokens)
        weight = np.repeat(weights, np.diff(self.starts))
        self.gains = weight * (1_000_000_000 * self.times // (1000 * self.times + 8 * length))
        filled = np.flatnonzero(np.diff(self.starts))
        self.most = np.zeros(len(weights), np.int64)
        if len(filled):
            self.most[filled] = np.maximum.reduceat(self.gains, self.starts[filled])

    def best(self, terms: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``k`` best for ``terms`` (rarest first), with scores.

        While a document that holds only terms still to come could reach the ``k``-th
        partial score, every document with the term gets a running sum. From then on no
        sums are added: those that can still reach it are brought to their exact scores.
        A sum below ``floor``, the ``k``-th score known from elsewhere, is of no use.
        """
        terms = terms[self.most[terms] > 0]
        to_come = np.append(np.cumsum(self.most[terms][::-1])[::-1], 0)
        sums = np.zeros(len(self.lengths), np.int64)
        kth, at = max(1, floor), 0
        while at < len(terms) and to_come[at] >= kth:
            own = slice(self.starts[terms[at]], self.starts[terms[at] + 1])
            sums[self.docs[own]] += self.gains[own]
            if len(sums) >= k:
                kth = max(kth, int(np.partition(sums, -k)[-k]))
            at += 1
        alive = np.flatnonzero((sums > 0) & (sums + to_come[at] >= kth))
        for i in range(at, len(terms)):
            own = slice(self.starts[terms[i]], self.starts[terms[i] + 1])
            place = np.minimum(np.searchsorted(self.docs[own], alive), own.stop - own.start - 1)
            sums[alive] += np.where(self.docs[own][place] == alive, self.gains[own][place], 0)
            alive = alive[sums[alive] + to_come[i + 1] >= kth]
        return alive, sums[alive]


def _terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    hashes, bounds = word_hashes(batch.column(1), gaps=MARKS)
    sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["item", "terms"])


def _counts(asked: np.ndarray):
    """Per batch how many documents hold each term; without a term, all documents and tokens."""
    def fn(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = Postings(batch.column(1), asked)
        docs = np.diff(found.starts)
        held = np.flatnonzero(docs)
        return pa.RecordBatch.from_pydict({
            "term": pa.array([None, *held.tolist()], pa.int32()),
            "docs": np.append(np.count_nonzero(found.lengths), docs[held]),
            "tokens": np.append(found.lengths.sum(), np.zeros(len(held), np.int64))})
    return fn


def _ranked(texts: DataFrame, items: list[np.ndarray], asked: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best documents for each of ``items`` within each partition: item, id, score."""
    kind = dict(texts.dtypes)["id"]
    totals = arrow_map(texts, _counts(asked), "term int, docs long, tokens long").groupBy("term").agg(F.sum("docs"), F.sum("tokens"))
    documents, tokens, frequency = 0, 0, np.zeros(len(asked), np.int64)
    for term, docs, words in totals.collect():  # a row for each asked term
        if term is None:
            documents, tokens = docs, words
        else:
            frequency[term] = docs
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in frequency.tolist()], np.int64)
    items = [terms[np.argsort(frequency[terms], kind="stable")] for terms in items]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, kind = [[] for _ in items], None
        for batch in batches:
            if not len(batch):
                continue
            kind = batch.schema.field(0).type
            found = Postings(batch.column(1), asked)
            found.score(weights, documents, tokens)
            order = np.argsort(np.asarray(batch.column(0).to_pylist(), object), kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            for i, terms in enumerate(items):
                docs, scores = found.best(terms, k, -best[i][-1][0] if len(best[i]) == k else 0)
                first = np.lexsort((place[docs], -scores))[:k]
                new = zip((-scores[first]).tolist(), batch.column(0).take(pa.array(docs[first])).to_pylist())
                best[i] = nsmallest(k, [*best[i], *new])
        rows = [(i, doc, -score) for i, top in enumerate(best) for score, doc in top]
        if rows:
            item, doc, score = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(doc, kind), pa.array(score, pa.int64())],
                                             names=["number", "id", "score"])

    return texts.mapInArrow(run, f"number int, id {kind}, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text: str = "text", terms_per_pass: int = TERMS_PER_PASS) -> DataFrame:
    """The ``k`` best documents for each item: ``item_col``, ``rank``, ``id_col``, ``score``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z
    lowered. A rare term weighs more, repeats count for less and less, and long documents
    need more of them. Only scores above 0 count; of equal scores the smaller id comes
    first. Each partition of the documents finds its own best for every item, and these
    are ranked together. Items come in groups of about ``terms_per_pass`` terms; each
    group takes one pass that counts and one that scores.

    A null or empty text has no terms: such a document is not counted and never found,
    and such an item has no rows. Rows that repeat an item's id are one item, whose text
    is the greatest of theirs; a null item id is an id like any other. Documents without
    an id are left out; rows that repeat one rank each on their own. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    session.ship_package(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    wanted = items.groupBy(F.col(item_col).alias("item")).agg(F.max(item_text).alias("text"))
    kind = dict(wanted.dtypes)["item"]
    sets = staged(arrow_map(wanted, _terms, f"item {kind}, terms array<long>").where("size(terms) > 0"), "search-items")
    groups = math.ceil((sets.agg(F.sum(F.size("terms"))).first()[0] or 0) / terms_per_pass)
    found = spark.createDataFrame([], f"item {kind}, id {dict(texts.dtypes)['id']}, score long")
    for group in range(groups):
        rows = sets.where(F.pmod(F.xxhash64("item"), F.lit(groups)) == group).collect()
        if not rows:
            continue
        hashes = [np.array(row.terms, np.int64).view(np.uint64) for row in rows]
        asked = np.unique(np.concatenate(hashes))
        names = spark.createDataFrame([(i, row.item) for i, row in enumerate(rows)], f"number int, item {kind}")
        with batch_limits(spark):
            best = staged(_ranked(texts, [np.searchsorted(asked, h) for h in hashes], asked, k), "search-best")
        found = found.unionByName(best.join(F.broadcast(names), "number").select("item", "id", "score"))
    # First within parts of an item's rows, so that no task sorts those of all partitions.
    order = [F.desc("score"), F.col("id")]
    part = Window.partitionBy("item", F.pmod(F.xxhash64("id"), F.lit(64))).orderBy(*order)
    some = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
