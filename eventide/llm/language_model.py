"""A word language model in memory-mapped Elias-Fano tries, trained and applied on Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide import session
from eventide.llm.elias_fano import EliasFano, successor
from eventide.llm.shards import _files
from eventide.llm.stage import arrow_map, batch_limits, qualified, staged
from eventide.llm.words import mix, portions, word_hashes

#: Stands after each text's words, and before its first one as their context.
END = np.uint64(0)
#: Taken off each count of a word after a context and given to words not seen there.
DISCOUNT = 0.75
#: Text bytes for each part of the trie.
PART_BYTES = 32 << 20
#: Bits that tell the contexts of one and of two words apart within a part. Counts of single
#: words must be exact; a pair of words that was never seen is taken for a seen one about once
#: in 100,000 times.
KEY_BITS = (54, 38)
_H32, _ODD = np.uint64(32), np.uint64(0x9E3779B97F4A7C15)


class Model(NamedTuple):
    """``2 ** bits`` trie parts for each length of context below ``folder``; all tokens
    and distinct ones."""

    folder: str
    bits: int
    tokens: int
    words: int


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text closed by the end token, and their number a text."""
    hashes, bounds = word_hashes(texts)
    return np.insert(hashes, bounds[1:], END), np.diff(bounds) + 1


def _part(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


def _key(hashes: np.ndarray, bits: int, level: int) -> np.ndarray:
    """The bits of a context's hash below those that name its part."""
    return (hashes << np.uint64(bits)) >> np.uint64(64 - KEY_BITS[level])


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed with the bytes of equal weight side by side, so leading zeros cost nothing."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type, size: int) -> np.ndarray:
    width = np.dtype(kind).itemsize
    flat = np.frombuffer(pa.decompress(data, size * width, "zstd"), np.uint8)
    return np.ascontiguousarray(flat.reshape(width, size).T).view(kind).reshape(-1)


def _grouped(context: np.ndarray, word: np.ndarray, count: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Distinct contexts in order, how many words follow each, and those words' marks
    (the upper half of their hashes) with counts."""
    order = np.argsort(context)
    context = context[order]
    first = np.diff(context, prepend=~context[:1]) != 0
    contexts = context[first]
    key = (np.cumsum(first, dtype=np.uint64) - np.uint64(1) << _H32) | word[order]
    if count is None:
        key.sort()
    else:
        within = np.argsort(key)
        key, count = key[within], count[order[within]]
    start = np.flatnonzero(np.diff(key, prepend=~key[:1]))
    total = np.diff(start, append=len(key)) if count is None else np.add.reduceat(count, start) if len(key) else count
    key = key[start]
    follow = np.bincount((key >> _H32).astype(np.int64), minlength=len(contexts))
    return contexts, follow, key.astype(np.uint32), total


def _contexts(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token the one before, and a hash of the two before; end tokens stand
    before a text, whatever text comes before it."""
    one = np.concatenate([[END], tokens])[:len(tokens)]
    two = np.concatenate([[END], one])[:len(one)]
    two[one == END] = END
    return one, mix(two * _ODD + one)


def _counted(bits: int):
    """Counts of a batch's words after one and after two words, packed by the trie part of
    these contexts. Parts for two words come after all those for one."""
    names = ["part", "contexts", "follow", "words", "counts"]

    def fn(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, _ = _tokens(batch.column(0))
        rows = []
        for level, before in enumerate(_contexts(tokens)):
            contexts, follow, words, counts = _grouped(before, tokens >> _H32, None)
            at = np.concatenate([[0], np.cumsum(follow)])
            edges = np.searchsorted(_part(contexts, bits), np.arange((1 << bits) + 1))
            for part, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                if a < b:
                    own = slice(at[a], at[b])
                    steps = np.diff(_key(contexts[a:b], bits, level), prepend=END)  # smaller numbers, so fewer bytes
                    rows.append(((level << bits) + part, *map(_packed, (
                        steps, follow[a:b].astype(np.uint32), words[own], counts[own].astype(np.uint32))), int(b - a), int(at[b] - at[a])))
        columns = list(zip(*rows)) if rows else [[] for _ in range(7)]
        kinds = [pa.int32(), *[pa.binary()] * 4, pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[*names, "n", "m"])
    return fn


def _save(folder: str, part: int, arrays: list[np.ndarray]) -> None:
    """One file: the arrays' lengths and types, then each array at a multiple of 8."""
    files, path = _files(folder)
    files.create_dir(path, recursive=True)
    draft = f"{path}/.draft-{uuid.uuid4().hex}"
    with files.open_output_stream(draft) as out:
        out.write(np.array([[len(a), ord(a.dtype.kind), a.dtype.itemsize] for a in arrays], np.int64).tobytes())
        for a in arrays:
            out.write(a.tobytes() + b"\0" * (-a.nbytes % 8))
    files.move(draft, f"{path}/part-{part:06d}.trie")


_ARRAYS = 9


@lru_cache(maxsize=4096)
def _load(folder: str, part: int):
    files, path = _files(folder)
    name = f"{path}/part-{part:06d}.trie"
    if files.get_file_info(name).type == fs.FileType.NotFound:
        return None
    # A mounted shared folder is mapped; other stores are read once per Python worker.
    local = isinstance(files, fs.LocalFileSystem)
    data = np.memmap(name, np.uint8, "r") if local else np.frombuffer(files.open_input_file(name).read(), np.uint8)
    head, at, arrays = data[:_ARRAYS * 24].view(np.int64).reshape(-1, 3), _ARRAYS * 24, []
    for size, kind, width in head.tolist():
        kind = np.dtype(f"{chr(kind)}{width}")
        arrays.append(data[at:at + size * kind.itemsize].view(kind))
        at += -(-size * kind.itemsize // 8) * 8
    return EliasFano(*arrays[:3]), EliasFano(*arrays[3:6]), *arrays[6:]


def train(docs: DataFrame, folder: str, text_col: str = "text", part_bytes: int = PART_BYTES) -> Model:
    """Count the words after each word, and after each two words, of all texts and write
    them as tries to the new ``folder``.

    A part of the trie holds the contexts whose hashes start alike: their hashes and
    the pointers to their successors as Elias-Fano sequences, and for each successor its
    mark and a probability in one byte. Single words also have their counts; pairs have, in
    one byte, the share that they leave to words not seen after them. The number of parts follows the
    size of the texts, so a task builds a part of much the same size however large the
    corpus is. Words are counted within each batch before they are sent.
    Null texts count as empty; an empty text is one end token.
    """
    spark = docs.sparkSession
    folder = qualified(spark, folder)
    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, int(np.ceil(np.log2(max(1, size / part_bytes)))))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, part = [], None
        for batch in batches:
            for part, c, f, w, k, n, m in zip(*(x.to_pylist() for x in batch.columns)):
                contexts = np.repeat(np.cumsum(_unpacked(c, np.uint64, n)), _unpacked(f, np.uint32, n))
                pieces.append((contexts, _unpacked(w, np.uint32, m), _unpacked(k, np.uint32, m)))
        if part is None:
            return
        context, word, count = (np.concatenate(x) for x in zip(*pieces))
        pieces.clear()
        contexts, follow, words, counts = _grouped(context, word.astype(np.uint64), count.astype(np.int64))
        pointers = np.concatenate([[0], np.cumsum(follow)])
        totals = np.add.reduceat(counts, pointers[:-1])
        chance = (counts - DISCOUNT) / np.repeat(totals, follow)
        single = part < 1 << bits  # contexts of one word are the words themselves
        seen = totals if single else _code(DISCOUNT * follow / totals, 16)
        _save(folder, part, [*EliasFano.of(contexts).arrays, *EliasFano.of(pointers).arrays, seen, words, _code(chance, 8)])
        yield pa.RecordBatch.from_pydict({"tokens": [int(totals.sum()) * single], "words": [len(contexts) * single]})

    with batch_limits(spark, 32):
        packed = arrow_map(texts, _counted(bits), "part int, contexts binary, follow binary, words binary, counts binary, n long, m long")
        built = packed.repartitionById(2 << bits, F.col("part")).mapInArrow(build, "tokens long, words long")
        tokens, words = staged(built, "language-model").agg(F.sum("tokens"), F.sum("words")).first()
    return Model(folder, bits, tokens or 0, words or 0)


def _code(chance: np.ndarray, steps: int) -> np.ndarray:
    """A probability in one byte, as halvings in so many steps each."""
    return np.clip(np.rint(-steps * np.log2(chance)), 0, 255).astype(np.uint8)


_CHANCES, _LEFT = 2.0 ** (-np.arange(256) / 8), 2.0 ** (-np.arange(256) / 16)


def _known(model: Model, level: int, contexts: np.ndarray) -> tuple[np.ndarray, ...]:
    """For distinct contexts in order: their counts (1 for known pairs), the share they leave to
    other words, and where their successors start and end within their trie parts; then where
    each part's contexts begin."""
    seen, start, end = (np.zeros(len(contexts), np.int64) for _ in range(3))
    left = np.ones(len(contexts))
    edges = np.searchsorted(_part(contexts, model.bits), np.arange((1 << model.bits) + 1))
    for part in np.flatnonzero(np.diff(edges)):
        own = slice(edges[part], edges[part + 1])
        if (trie := _load(model.folder, (level << model.bits) + int(part))) is not None:
            at = trie[0].find(_key(contexts[own], model.bits, level))
            ok = np.flatnonzero(at >= 0)
            at = at[ok]
            start[own][ok], end[own][ok] = trie[1].at(at), trie[1].at(at + 1)
            seen[own][ok] = 1 if level else trie[2][at]
            left[own][ok] = _LEFT[trie[2][at]] if level else DISCOUNT * (end[own][ok] - start[own][ok]) / trie[2][at]
    return seen, left, start, end, edges


def _after(model: Model, level: int, known: tuple[np.ndarray, ...], before: np.ndarray, marks: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """The chance of each token after its context, the one at ``before`` in ``known``;
    ``shorter`` has the chances by a shorter context."""
    _, left, start, end, edges = known
    # What the context leaves to words that did not follow it, shared as by the shorter one.
    chance = left[before] * shorter
    order = np.argsort(before, kind="stable")
    cuts = np.searchsorted(before[order], edges)
    for part in np.flatnonzero(np.diff(cuts)):
        own = order[cuts[part]:cuts[part + 1]]
        if (trie := _load(model.folder, (level << model.bits) + int(part))) is not None:
            at = successor(trie[3], start[before[own]], end[before[own]], marks[own])
            chance[own[at >= 0]] += _CHANCES[trie[4][at[at >= 0]]]
    return chance


def _scores(model: Model, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Per text: tokens, tokens known, and log10 probability by words alone and by the model."""
    tokens, sizes = _tokens(texts)
    kinds, which = np.unique(tokens, return_inverse=True)
    known = _known(model, 0, kinds)
    alone = ((known[0] + 1) / (model.tokens + model.words + 1))[which]
    marks = (tokens >> _H32).astype(np.uint32)
    one, two = _contexts(tokens)
    chance = _after(model, 0, known, np.searchsorted(kinds, one), marks, alone)
    pairs, before = np.unique(two, return_inverse=True)
    chance = _after(model, 1, _known(model, 1, pairs), before, marks, chance)
    firsts = np.cumsum(sizes) - sizes
    total = lambda x: np.add.reduceat(x, firsts)
    return sizes, total((known[0] > 0).astype(np.int64)[which]), total(np.log10(alone)), total(np.log10(np.minimum(chance, 1)))


def score_texts(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the text's words and its end, each given the
    two words before; ``base_score`` takes each word's own frequency, with one added to all
    counts. ``n_known`` counts tokens that the training texts have. Null counts as an
    empty text, which is an end token alone. Other columns are kept; those with one of
    the four names are replaced.
    """
    session.ship_package(docs.sparkSession)
    shape = "n_tokens long, n_known long, base_score double, score double"

    @F.arrow_udf(f"struct<{shape}>")
    def judged(texts: pa.Array) -> pa.Array:
        some = [_scores(model, own) for own in portions(texts)]
        parts = [np.concatenate(part) for part in zip(*some)] if some else [np.zeros(0)] * 4
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        return pa.StructArray.from_arrays([pa.array(p, k) for p, k in zip(parts, kinds)], names=[c.split()[0] for c in shape.split(", ")])

    kept = docs.drop(*(c.split()[0] for c in shape.split(", ")))
    return kept.withColumn("_score", judged(text_col)).select(*[F.col(f"`{c}`") for c in kept.columns], "_score.*")


def held_out(id_col: str) -> Column:
    """A seventh of the documents, by the CRC-32 of their ids; no row without an id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 7 == 2, F.lit(False))
