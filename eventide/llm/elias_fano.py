"""Non-decreasing number sequences in about two bits a number beyond their spacing."""

from __future__ import annotations

import numpy as np

_ONE, _STEPS = np.uint64(1), (32, 16, 8, 4, 2, 1)


class EliasFano:
    """Each number's low bits stand in an array; the high parts are written as gaps of
    zeros before a one, with the ones counted at each 64-bit word to find places fast.
    All three arrays may be memory-mapped."""

    def __init__(self, low: np.ndarray, high: np.ndarray, ones: np.ndarray):
        self.low, self.high, self.ones = low, high, ones
        self.bits = np.uint64(low.dtype.itemsize * 8 if len(low) else 0)
        self.size = int(ones[-1]) + int(np.bitwise_count(high[-1]))
        self.arrays = (low, high, ones)

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values, n = values.astype(np.uint64), len(values)
        top = int(values[-1]) if n else 0
        bits = min((0, 8, 16, 32), key=lambda b: b + 1.5 * (top >> b) / max(n, 1))
        low = values.astype(f"u{bits // 8}") if bits else np.zeros(0, np.uint8)
        places = (values >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        flags = np.zeros(-(-((top >> bits) + n + 1) // 64) * 64, bool)
        flags[places] = True
        high = np.packbits(flags, bitorder="little").view(np.uint64)
        return cls(low, high, np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])[:-1].astype(np.uint32))

    def _select(self, rank: np.ndarray, one: bool) -> np.ndarray:
        """The place of the one (or zero) that has ``rank`` of its kind before it."""
        before = self.ones if one else np.arange(len(self.high)) * 64 - self.ones
        word = np.searchsorted(before, rank.astype(before.dtype), "right") - 1
        bits, left = self.high[word] if one else ~self.high[word], (rank - before[word]).astype(np.uint64)
        place = word * 64
        for width in _STEPS:
            some = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.uint64)
            on = left >= some
            left -= some * on
            bits = bits >> (np.uint64(width) * on)
            place += width * on
        return place

    def at(self, index: np.ndarray) -> np.ndarray:
        """The numbers at ``index``."""
        high = (self._select(index, True) - index).astype(np.uint64)
        return (high << self.bits) | self.low[index].astype(np.uint64) if self.bits else high

    def find(self, values: np.ndarray) -> np.ndarray:
        """The index of each value, or -1: a search among those with its high part."""
        out = np.full(len(values), -1, np.int64)
        high = (values >> self.bits).astype(np.int64)
        todo = np.flatnonzero(high < len(self.high) * 64 - self.size) if self.size else out[:0]
        high = high[todo]
        start = np.where(high > 0, self._select(np.maximum(high - 1, 0), False) + 1, 0) - high
        end = self._select(high, False) - high
        if self.bits:
            out[todo] = successor(self.low, start, end, values[todo].astype(self.low.dtype))
        else:
            out[todo] = np.where(start < end, start, -1)
        return out


def successor(sorted_runs: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value stands within its own sorted stretch ``[start, end)``, or -1."""
    a, b = start.copy(), end.copy()
    todo = np.flatnonzero(a < b)
    while len(todo):
        mid = (a[todo] + b[todo]) >> 1
        less = sorted_runs[mid] < values[todo]
        a[todo] = np.where(less, mid + 1, a[todo])
        b[todo] = np.where(less, b[todo], mid)
        todo = todo[a[todo] < b[todo]]
    hit = np.flatnonzero(a < end)
    hit = hit[sorted_runs[a[hit]] == values[hit]]
    out = np.full(len(values), -1, np.int64)
    out[hit] = a[hit]
    return out
