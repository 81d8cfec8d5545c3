"""A two-level trie of word pairs in few bytes: Elias-Fano sequences and quantised logarithms.

All parts of a trie lie in one buffer, so a memory-mapped file serves as well as bytes.
"""

from __future__ import annotations

import math

import numpy as np

STEP = 1 / 4096  # of logarithms, which 16 bits hold up to 16
SPARE_BITS = 20  # of a lower word's hash, beyond those that number its run: one unknown pair in a million is taken for a known one


def short(below: np.ndarray, run: np.ndarray) -> np.ndarray:
    """Hashes below 2**32, cut to what tells them apart in runs of these lengths; so all parts of a level are equally dense."""
    return below >> np.maximum(32 - SPARE_BITS - np.ceil(np.log2(np.maximum(run, 1))).astype(np.int64), 0)


class EliasFano:
    """A sorted sequence: low bits packed, high bits as gaps in a bit vector."""

    def __init__(self, buffer: memoryview):
        self.size, self.low_bits, n_low, n_high = np.frombuffer(buffer, np.int64, 4).tolist()
        words = np.frombuffer(buffer, np.uint64, n_low + n_high, 32)
        self.low, self.high = words[:n_low], words[n_low:]
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)])
        self.bytes = 32 + 8 * (n_low + n_high)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """The bytes of a sequence of integers below 2**62 that never falls."""
        n, top = len(values), int(values[-1]) if len(values) else 0
        bits = max(0, int(math.log2((top + 1) / n))) if n else 0
        place = np.arange(n, dtype=np.int64)
        low = np.zeros(n * bits // 64 + 2, np.uint64)
        if bits:
            part, word, shift = (values & ((1 << bits) - 1)).astype(np.uint64), place * bits >> 6, (place * bits & 63).astype(np.uint64)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            low[word[first]] |= np.bitwise_or.reduceat(part << shift, first)
            over = shift + np.uint64(bits) > 64
            low[word[over] + 1] |= part[over] >> (np.uint64(64) - shift[over])
        at = (values >> bits) + place
        high = np.zeros((int(at[-1]) if n else 0) // 64 + 1, np.uint64)
        if n:
            first = np.flatnonzero(np.append(True, at[1:] >> 6 != at[:-1] >> 6))
            high[at[first] >> 6] = np.bitwise_or.reduceat(np.uint64(1) << (at & 63).astype(np.uint64), first)
        return np.array([n, bits, len(low), len(high)]).tobytes() + low.tobytes() + high.tobytes()

    def _select(self, rank: np.ndarray, before: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Where the set bit of each rank stands, given how many stand before each word."""
        word = np.searchsorted(before, rank, "right") - 1
        left, bits, place = (rank - before[word]).astype(np.uint8), words[word], np.zeros(len(rank), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            half = np.bitwise_count(bits >> place & np.uint64((1 << width) - 1))
            above = half <= left
            left = left - np.where(above, half, 0).astype(np.uint8)
            place += np.where(above, np.uint64(width), np.uint64(0))
        return word * 64 + place.astype(np.int64)

    def at(self, index: np.ndarray) -> np.ndarray:
        """The values at some places."""
        high = self._select(index, self.ones, self.high) - index
        if not self.low_bits:
            return high
        word, shift = index * self.low_bits >> 6, (index * self.low_bits & 63).astype(np.uint64)
        bits = self.low[word] >> shift | np.where(shift > 0, self.low[word + 1] << (np.uint64(64) - np.maximum(shift, np.uint64(1))), np.uint64(0))
        return high << self.low_bits | (bits & np.uint64((1 << self.low_bits) - 1)).astype(np.int64)

    def first_not_below(self, values: np.ndarray) -> np.ndarray:
        """The first place of each value, or of the next greater one."""
        zeros, words = np.arange(len(self.high) + 1) * 64 - self.ones, ~self.high
        high = values >> self.low_bits
        inside = np.minimum(high, zeros[-1])  # where the values of one high part begin and end
        begin = np.where(inside > 0, self._select(np.maximum(inside - 1, 0), zeros, words) - inside + 1, 0)
        end = np.where(high < zeros[-1], self._select(np.minimum(inside, zeros[-1] - 1), zeros, words) - inside, self.size)
        begin, end = np.minimum(begin, self.size), np.minimum(end, self.size)
        open_ = np.flatnonzero(begin < end)
        while len(open_):
            middle = (begin[open_] + end[open_]) // 2
            less = self.at(middle) < values[open_]
            begin[open_[less]], end[open_[~less]] = middle[less] + 1, middle[~less]
            open_ = open_[begin[open_] < end[open_]]
        return begin


class Trie:
    """Words with their counts, and below each of them the words before it with a log10 value.

    Words of the lower level are stored relative to the word above: each run goes on from
    where the run before it ended, which keeps the whole level sorted and dense.
    """

    def __init__(self, buffer: bytes | memoryview):
        view, self.levels, start = memoryview(buffer), [], 0
        for _ in range(3):
            self.levels.append(EliasFano(view[start:]))
            start += self.levels[-1].bytes
        self.counts = np.frombuffer(view, np.int64, self.levels[0].size, start)
        self.codes = np.frombuffer(view, np.uint16, self.levels[2].size, start + self.counts.nbytes)

    @staticmethod
    def encode(words: np.ndarray, counts: np.ndarray, place: np.ndarray, below: np.ndarray, values: np.ndarray) -> bytes:
        """The bytes of a trie.

        ``words`` are distinct sorted 64-bit hashes, each with a pair at least. The other arrays hold distinct pairs, sorted: the
        place of the upper word in ``words``, the lower word (below 2**32) and a value from 0 to 16.
        """
        pointers = np.searchsorted(place, np.arange(len(words) + 1))
        below = short(below, np.diff(pointers)[place])
        last = below[pointers[1:] - 1] + 1
        codes = np.minimum(np.rint(values / STEP), 65535).astype(np.uint16)
        levels = (words >> np.uint64(2)).astype(np.int64), pointers, below + (np.cumsum(last) - last)[place]
        return b"".join(map(EliasFano.encode, levels)) + counts.astype(np.int64).tobytes() + codes.tobytes()

    def find(self, words: np.ndarray, place: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The counts of ``words``, and the values of pairs given as in ``encode``, in any order; 0 for what the trie lacks."""
        names, pointers, lower = self.levels
        values = np.zeros(len(place))
        if not lower.size:
            return np.zeros(len(words), np.int64), values
        sought = (words >> np.uint64(2)).astype(np.int64)
        node = np.minimum(names.first_not_below(sought), names.size - 1)
        known = names.at(node) == sought
        begin, end = pointers.at(node), pointers.at(node + 1)
        base = np.where(begin > 0, lower.at(np.maximum(begin - 1, 0)) + 1, 0)
        most = lower.at(end - 1) - base
        below = short(below, (end - begin)[place])
        here = np.flatnonzero(known[place] & (below <= most[place]))
        wanted = below[here] + base[place[here]]
        at = lower.first_not_below(wanted)
        hit = lower.at(at) == wanted
        values[here[hit]] = self.codes[at[hit]] * STEP
        return np.where(known, self.counts[node], 0), values
