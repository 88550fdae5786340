"""Word and shingle hashes of whole text columns, computed on Arrow batches in numpy.

A batch's texts lie back to back in one UTF-8 buffer, so words are found and hashed for
all of them at once. The buffer is walked in blocks that end between words; the extra
memory stays near ``BLOCK`` times a small factor however long a text is, unless one
single word is longer than a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 17
PORTION = 4 << 20
_MUL = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93

#: A-Z lowered, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that end a word: space and the control characters tab to carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes outside terms, which are runs of ASCII letters, digits and anything beyond ASCII.
MARKS = np.arange(256) < 0x80
MARKS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * _MUL) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def buffer_of(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes and the offsets of each text; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def portions(texts: pa.Array, size: int = PORTION) -> Iterator[pa.Array]:
    """``texts`` in turn, each time as many as hold about ``size`` bytes, or one.

    What a task keeps for each byte of text then depends on ``size`` and not on its batches.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts[start:end]
        start = end


def word_hashes(texts: pa.Array | pa.ChunkedArray, prefix: int | None = None, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the range of each text in them.

    A-Z are lowered; words are runs of bytes outside ``gaps``, which are white space. Text ``i``
    owns ``hashes[bounds[i]:bounds[i + 1]]``. With ``prefix`` only so many first bytes
    of each word count.
    """
    data, offsets = buffer_of(texts)
    size = len(data)
    edge = np.zeros(size + 1, bool)  # a text begins here, so no word runs across
    edge[offsets] = True
    hashes, begins = [], []
    at = 0
    while at < size:
        end = min(at + BLOCK, size)
        if end < size:
            cut = np.flatnonzero(gaps[data[at:end]] | edge[at + 1:end + 1])
            if len(cut):
                end = at + int(cut[-1]) + 1
            else:  # one word fills the block: go on to its end
                while end < size and not (edge[end] or gaps[data[end]]):
                    end += 1
        block = data[at:end]
        inside = ~gaps[block]
        first = inside.copy()
        first[1:] &= ~inside[:-1] | edge[at + 1:end]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | edge[at + 1:end]
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        up, down = _powers(max(BLOCK, 1 << (len(block) - 1).bit_length()))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_byte_values()[LOWER[block]] * up[:len(block)], out=sums[1:])
        if prefix:
            last = np.minimum(last, first + prefix - 1)
        hashes.append(mix((sums[last + 1] - sums[first]) * down[first]))
        begins.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, words: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words has one shingle, its whole sequence; one without words none.
    """
    hashes, bounds = word_hashes(texts)
    run = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        run = run * _MUL + hashes[k:k + len(run)]
    run = mix(run)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(run[a:b - words + 1]))
        else:
            whole = np.zeros(min(1, b - a), np.uint64)
            for h in hashes[a:b]:
                whole = whole * _MUL + h
            out.append(mix(whole ^ np.uint64(b - a)))
    return out
