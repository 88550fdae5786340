"""Byte-pair tokens of whole text columns, by an index of where each pair of tokens stands."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide import session
from eventide.llm.stage import arrow_map
from eventide.llm.tokens import PATTERN

#: Characters of a text that are cut into pieces at once.
STRETCH = 1 << 20
#: Pieces whose tokens a task keeps for its next batches.
KEPT_PIECES = 500_000


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a vocabulary file.

    Printable Latin-1 characters stand for themselves, all others follow from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Vocabulary:
    """A byte-level vocabulary: the content of a ``tokenizer.json`` file."""

    def __init__(self, content: str):
        file = json.loads(content)
        byte_of, tokens = byte_characters(), file["model"]["vocab"]
        added = {token["content"]: token["id"] for token in file["added_tokens"]}
        self.size = 1 + max([*tokens.values(), *added.values()])
        self.bytes = [b""] * self.size
        for token, number in tokens.items():
            self.bytes[number] = bytes(byte_of[c] for c in token)
        for token, number in added.items():
            self.bytes[number] = token.encode()
        self.added = added
        self.single = np.zeros(256, np.int64)
        for char, byte in byte_of.items():
            self.single[byte] = tokens[char]
        # The rank of a pair is its place in the list of merges.
        merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        self.merges = np.array([(tokens[a], tokens[b], tokens[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        # One number for a pair; there is one more token, which ends pieces and joins nothing.
        keys = self.merges[:, 0] * (self.size + 1) + self.merges[:, 1]
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.stops = regex.compile("|".join(regex.escape(t) for t in sorted(added, key=len, reverse=True))) if added else None

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of pairs of tokens, -1 for those that never merge."""
        if not len(self.keys):
            return np.full(len(left), -1)
        key = left * (self.size + 1) + right
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[place] == key, self.ranks[place], -1)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all pieces in a row, and how many each piece has.

        An index lists the positions of every pair that can merge. The pair of the
        lowest rank merges at all its positions at once; then the pairs with the
        neighbours enter the lists of their own ranks. Positions whose tokens have changed
        since they were listed are passed over.
        """
        sizes = np.array([len(p) for p in pieces], np.int64)
        end, ends = int(sizes.sum()), np.cumsum(sizes)
        token = np.append(self.single[np.frombuffer(b"".join(pieces), np.uint8)], self.size)
        after, before = np.arange(1, end + 2), np.arange(-1, end)
        after[ends[sizes > 0] - 1] = before[(ends - sizes)[sizes > 0]] = after[end] = end
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def enter(at: np.ndarray) -> None:
            ranks = self.rank(token[at], token[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(at)]
            for rank, a, b in zip(ranks[bounds[:-1]].tolist() if len(at) else (), bounds, bounds[1:]):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(waiting, rank)
                index[rank].append(at[a:b])

        enter(np.arange(end))
        while waiting:
            rank = heapq.heappop(waiting)
            first, second, merged = self.merges[rank].tolist()
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            at = at[token[at] == first]
            right = after[at]
            at, right = at[token[right] == second], right[token[right] == second]
            if first == second and len(at) > 1:
                # In a run of equal tokens every other position merges, from the left.
                number = np.arange(len(at))
                begins = np.append(True, right[:-1] != at[1:])
                odd = (number - np.maximum.accumulate(np.where(begins, number, 0))) % 2 == 1
                at, right = at[~odd], right[~odd]
            if not len(at):
                continue
            token[at], token[right] = merged, -1
            following = after[right]
            after[at], before[following] = following, at
            left = before[at]
            enter(np.unique(np.concatenate([at, left[left < end]])))
        left = token[:end] >= 0
        sums = np.append(0, np.cumsum(left))
        return token[:end][left], sums[ends] - sums[ends - sizes]


@lru_cache(maxsize=2)
def vocabulary(content: str) -> Vocabulary:
    return Vocabulary(content)


def _stretches(text: str) -> Iterator[str]:
    """The text in parts that end before a lone space, where no piece runs across."""
    start = 0
    while len(text) - start > STRETCH:
        cut = _LONE_SPACE.search(text, start + STRETCH)
        if not cut:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


_LONE_SPACE = regex.compile(r"\S(?= \S)")
_PIECES = regex.compile(PATTERN)


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def encoder(content: str):
    """A function from a text array to its tokens in a row and how many each text has.

    Pieces that occur again, also in later batches of a task, are not merged again.
    """
    words = vocabulary(content)
    numbers, flat, sizes = _Numbers(), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        nonlocal numbers, flat, sizes
        if len(numbers) > KEPT_PIECES:
            numbers, flat, sizes = _Numbers(), flat[:0], sizes[:0]
        known, codes, lengths = len(numbers), [], []
        for text in texts:
            text, own, start = text.as_py() or "", [], 0
            for stop in words.stops.finditer(text) if words.stops else ():
                own += [p for part in _stretches(text[start:stop.start()]) for p in map(numbers.__getitem__, _PIECES.findall(part))]
                own.append(numbers[words.added[stop[0]]])  # added tokens are keys by number
                start = stop.end()
            for part in _stretches(text[start:]):
                own += map(numbers.__getitem__, _PIECES.findall(part))
            codes.append(np.array(own, np.int64))
            lengths.append(len(own))
        new = list(numbers)[known:]
        whole = {i: key for i, key in enumerate(new) if isinstance(key, int)}
        tokens, counts = words.merge([b"" if isinstance(key, int) else key.encode() for key in new])
        if whole:
            places = np.cumsum(counts)[list(whole)]
            tokens = np.insert(tokens, places, list(whole.values()))
            counts[list(whole)] = 1
        flat, sizes = np.concatenate([flat, tokens]), np.concatenate([sizes, counts])
        codes = np.concatenate(codes) if codes else np.zeros(0, np.int64)
        own = sizes[codes]
        ends = np.cumsum(own)
        out = flat[np.repeat((np.cumsum(sizes) - sizes)[codes] - (ends - own), own) + np.arange(own.sum())]
        return out, np.diff(np.append(0, ends)[np.append(0, np.cumsum(lengths))])

    return encode


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte-pair tokens of each document: ``id_col``, ``n_tokens``, ``ids``.

    ``tokenizer`` is the content of a ``tokenizer.json`` with a byte-level vocabulary.
    ``ids`` holds the token numbers as little-endian unsigned 32-bit integers. Where an added
    token such as an end mark stands in a text, it is that one token. A null text counts
    as empty and has no tokens. Every row is encoded, also repeated ones and those
    without an id. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    session.ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        for batch in batches:
            tokens, sizes = encode(batch.column(1))
            offsets = np.append(0, np.cumsum(sizes)) * 4
            ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [
                None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(tokens.astype("<u4"))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), ids.cast(pa.binary())],
                                             names=["id", "n_tokens", "ids"])

    return texts.mapInArrow(run, f"id {dict(texts.dtypes)['id']}, n_tokens long, ids binary").withColumnRenamed("id", id_col)


def decode_ids(coded: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``coded`` with ``text_col``: the text that the token numbers of ``ids_col`` stand for.

    The numbers are packed as ``encode_texts`` packs them. Bytes that are no UTF-8, which
    only cut token lists have, become replacement characters. Null ids give a null text.
    """
    shared = coded.sparkSession.sparkContext.broadcast(tokenizer)
    at = coded.columns.index(ids_col)

    def fn(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_bytes = vocabulary(shared.value).bytes
        texts = [None if ids is None else b"".join([token_bytes[n] for n in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")
                 for ids in batch.column(at).to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, text_col])

    fields = ", ".join(f"`{name}` {kind}" for name, kind in coded.dtypes)
    return arrow_map(coded, fn, f"{fields}, `{text_col}` string")
