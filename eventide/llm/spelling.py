"""Spelling variants: words one letter apart, found with k-d trees over letter counts."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide import session
from eventide.llm.stage import arrow_map, staged

LETTERS = r"[A-Za-zÀ-ÿ]"
#: Words that one task searches, about, and words that show where to divide them.
CELL, SAMPLE = 50_000, 200_000
#: Words in a leaf, and comparisons held in memory at once.
LEAF, BLOCK = 64, 1 << 22


def count_words(docs: DataFrame, text_col: str = "text", letters: int = 7, times: int = 2) -> DataFrame:
    """``word``, ``n``: runs of at least ``letters`` letters that occur ``times`` times or more.

    Letters are A-Z, a-z and the Latin-1 ones from U+00C0 on; only A-Z are lowered. A null
    text has no words. Words are counted as written before the few distinct ones are lowered.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(f"{LETTERS}{{{letters},}}"), F.lit(0))).alias("run"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    counted = runs.groupBy("run").count().groupBy(F.translate("run", upper, upper.lower()).alias("word"))
    return counted.agg(F.sum("count").alias("n")).where(F.col("n") >= times)


def characters(words: list[str], length: int) -> np.ndarray:
    """The code points of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)


def letter_counts(chars: np.ndarray) -> np.ndarray:
    """Each row's letter counts up to two, as bits: one for the first of a letter, one for more.

    Two words then differ in no more bits than their counts differ in sum. Letters
    whose code points are equal modulo 32 share their bits, which keeps that so.
    """
    some = np.zeros(len(chars), np.uint64)
    more = some.copy()
    for column in chars.T:
        bit = np.uint64(1) << (column % 32).astype(np.uint64)
        more |= some & bit
        some |= bit
    return some | more << np.uint64(32)


def grow(counts: np.ndarray, rows: np.ndarray, most: float):
    """A k-d tree: ``(bit, rows without it, rows with it)``, and row numbers as leaves.

    Every node is divided by the bit that halves it best, until ``most`` rows are left or
    all are alike.
    """
    if len(rows) > most:
        own = counts[rows]
        halves = [abs(2 * int(np.count_nonzero(own >> np.uint64(bit) & np.uint64(1))) - len(own)) for bit in range(64)]
        bit = int(np.argmin(halves))
        if halves[bit] < len(rows):
            has = (own >> np.uint64(bit) & np.uint64(1)).astype(bool)
            return bit, grow(counts, rows[~has], most), grow(counts, rows[has], most)
    return rows


def reach(tree, counts: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each leaf with the numbers of those ``counts`` whose distance to its box may be ``distance``."""
    todo = [(tree, np.arange(len(counts)), np.full(len(counts), distance, np.int8))]
    while todo:
        node, asking, left = todo.pop()
        if not isinstance(node, tuple):
            yield node, asking
            continue
        has = (counts[asking] >> np.uint64(node[0]) & np.uint64(1)).astype(np.int8)
        for side in (0, 1):
            rest = left - (has != side)
            if (near := rest >= 0).any():
                todo.append((node[1 + side], asking[near], rest[near]))


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of ``long`` is that of ``short`` with one letter replaced or put in."""
    length = short.shape[1]
    if long.shape[1] == length:
        return np.count_nonzero(short != long, axis=1) == 1
    front = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    back = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return front + back >= length


def near_words(tree, words: np.ndarray, counts: np.ndarray, asking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asking, word) of row numbers that are one edit apart.

    ``words`` are the characters of the words in ``tree``; those of ``asking`` are as long
    or one shorter.
    """
    distance = 2 if asking.shape[1] == words.shape[1] else 1
    bits, pairs = letter_counts(asking), [(np.zeros(0, np.int64),) * 2]
    for leaf, near in reach(tree, bits, distance):
        step = max(1, BLOCK // max(1, len(leaf)))
        for at in range(0, len(near), step):
            some = near[at:at + step]
            i, j = np.nonzero(np.bitwise_count(bits[some][:, None] ^ counts[leaf]) <= distance)
            i, j = some[i], leaf[j]
            for part in range(0, len(i), BLOCK // 16):
                a, b = i[part:part + BLOCK // 16], j[part:part + BLOCK // 16]
                right = one_edit(asking[a], words[b])
                pairs.append((a[right], b[right]))
    return tuple(np.concatenate(side) for side in zip(*pairs))


def _cells(sample: list[str], share: float, size: int) -> dict[int, tuple]:
    """For each word length a tree whose leaves are numbered cells of about ``size`` words."""
    trees, number = {}, 0

    def numbered(node):
        nonlocal number
        if isinstance(node, tuple):
            return node[0], numbered(node[1]), numbered(node[2])
        number += 1
        return number

    for length in {len(word) for word in sample}:
        own = [word for word in sample if len(word) == length]
        trees[length] = numbered(grow(letter_counts(characters(own, length)), np.arange(len(own)), size * share))
    return trees


def _placed(trees: dict[int, tuple]):
    """Every word as ``home`` in its own cell, and as a guest in the cells that may hold near ones."""
    def fn(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = batch.column(0)
        lengths = np.array([len(w) for w in words.to_pylist()], np.int64)
        rows, cells, homes = [], [], []
        for length in np.unique(lengths).tolist():
            own = np.flatnonzero(lengths == length)
            counts = letter_counts(characters(words.take(pa.array(own)).to_pylist(), length))
            home = np.zeros(len(own), np.int64)
            # Lengths that the sample lacks have one cell each.
            for cell, near in reach(trees.get(length, -length), counts, 0):
                home[near] = cell
            places = [(home, np.arange(len(own)), True)]
            # Of two cells with words of one length, the later one sees the other's words.
            places += [(np.full(len(near), cell), near, False) for cell, near in reach(trees.get(length, -length), counts, 2)]
            places = [(cell[keep], near[keep], at_home) for cell, near, at_home in places for keep in [at_home | (cell > home[near])]]
            places += [(np.full(len(near), cell), near, False) for cell, near in reach(trees.get(length + 1, -length - 1), counts, 1)]
            for cell, near, at_home in places:
                rows.append(own[near])
                cells.append(cell)
                homes.append(np.full(len(near), at_home))
        if not rows:
            return None
        rows = pa.array(np.concatenate(rows))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(cells), pa.int64()), pa.array(np.concatenate(homes)),
                                           words.take(rows), batch.column(1).take(rows)], names=["cell", "home", "word", "n"])
    return fn


def _pairs(cell: pa.Table) -> pa.Table:
    """All pairs of near words with one of them at home in ``cell``."""
    words = np.array(cell["word"].to_pylist(), object)
    lengths, home = np.array([len(w) for w in words]), np.asarray(cell["home"])
    points, found = np.flatnonzero(home), []
    if len(points):
        length = int(lengths[points[0]])
        chars = characters(words[points].tolist(), length)
        counts = letter_counts(chars)
        tree = grow(counts, np.arange(len(points)), LEAF)
        a, b = near_words(tree, chars, counts, chars)
        found.append((points[a[a < b]], points[b[a < b]]))
        for guests in (np.flatnonzero(~home & (lengths == length)), np.flatnonzero(lengths == length - 1)):
            a, b = near_words(tree, chars, counts, characters(words[guests].tolist(), int(lengths[guests[0]]) if len(guests) else length))
            found.append((guests[a], points[b]))
    a, b = (pa.array(np.concatenate(side) if found else [], pa.int64()) for side in (zip(*found) if found else ((), ())))
    return pa.table([cell["word"].take(a), cell["n"].take(a), cell["word"].take(b), cell["n"].take(b)], names=["a", "a_n", "b", "b_n"])


def near_pairs(words: DataFrame, cell: int = CELL) -> DataFrame:
    """``a``, ``a_n``, ``b``, ``b_n``: every two of ``words`` (word, n) that are one edit apart, once.

    One edit changes the letter counts by two at most in sum. So the words of each length
    are divided by k-d trees into cells of about ``cell`` words, and each word goes to the
    cells that its counts may reach. There the search goes on in a tree of the cell's words,
    and the order of letters decides. A sample of at most ``SAMPLE`` words shows where to
    divide; it evens out the cells and has no part in what is found.
    """
    spark = words.sparkSession
    session.ship_package(spark)
    total = words.count()
    share = min(1.0, SAMPLE / max(1, total))
    trees = _cells([row.word for row in words.select("word").sample(share, 1).limit(2 * SAMPLE).collect()], share, cell)
    placed = arrow_map(words.select("word", "n"), _placed(trees), "cell long, home boolean, word string, n long")
    return placed.groupBy("cell").applyInArrow(_pairs, "a string, a_n long, b string, b_n long")


def spelling_variants(words: DataFrame, ratio: int = 10, cell: int = CELL) -> DataFrame:
    """Which more frequent word each word is a variant of.

    ``words`` has distinct ``word`` and their count ``n``. Returned are ``word``, ``n``,
    ``n_near`` (how many words are one letter put in, left out or replaced away), ``form``
    with its count ``form_n``, and ``root``. The form is the most frequent near word (of
    equal ones the first in code-point order) if it occurs at least ``ratio`` (over 1) times as
    often; the root is where forms lead in the end, or the word itself. Rows without a word
    or count are left out, and empty words are near to words of one letter.
    """
    words = staged(words.select("word", F.col("n").cast("long").alias("n")).dropna(), "spelling-words")
    pairs = staged(near_pairs(words, cell), "spelling-pairs")
    both = pairs.toDF("word", "n", "near", "near_n").unionByName(pairs.toDF("near", "near_n", "word", "n"))
    best = both.groupBy("word").agg(F.count("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    enough = -F.col("best.less") >= F.lit(ratio) * F.col("n")
    told = staged(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n")), "spelling-forms")
    # Counts grow with each step to a form, so the steps are few; each turn doubles them.
    roots = told.where("form is not null").select("word", F.col("form").alias("root"))
    steps = math.log(max(1, words.agg(F.max("n")).first()[0] or 1), ratio)
    for _ in range(math.ceil(math.log2(steps + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return told.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
