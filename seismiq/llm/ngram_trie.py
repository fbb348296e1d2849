"""A two-level n-gram trie in compact, memory-mapped arrays.

The contexts, as 64-bit hashes, form one sorted sequence. The words that follow each
context form another, in which each context's words count on from the last of the
context before, so that the whole sequence rises. Both are Elias-Fano coded: of each
number the low bits are stored as they are and the high bits in unary. Pointers from
contexts to their words rise as well and are stored alike. A word is looked up by a
successor search within the range that its context's pointers give. Probabilities
take one byte.
"""

from __future__ import annotations

import tempfile

import numpy as np

BLOCK_BITS = 64
#: One byte holds the logarithm of a probability from 10^-LOWEST to 1; 0 is none.
LOWEST = 8.0


def quantise(p: np.ndarray) -> np.ndarray:
    logs = np.log10(np.maximum(p, 10 ** -LOWEST))
    return np.where(p > 0, np.rint(255 + logs * (254 / LOWEST)), 0).astype(np.uint8)


def restore(codes: np.ndarray) -> np.ndarray:
    table = 10 ** ((np.arange(256) - 255) * (LOWEST / 254))
    table[0] = 0
    return table[codes]


def mapped(*arrays: np.ndarray) -> list[np.ndarray]:
    """The arrays in one temporary file, mapped into memory; it goes with them."""
    with tempfile.TemporaryFile() as file:
        offsets = []
        for a in arrays:
            offsets.append(file.tell())
            file.write(a.tobytes() or b"\0")
        file.flush()
        return [np.memmap(file, a.dtype, "r", at, a.shape) if a.size else a for a, at in zip(arrays, offsets)]


class RisingNumbers:
    """A sorted sequence of unsigned 64-bit numbers, Elias-Fano coded."""

    def __init__(self, values: np.ndarray) -> None:
        values = values.astype(np.uint64)
        self.size = len(values)
        spread = int(values[-1]) // self.size if self.size else 0
        self.low_bits = max(0, spread.bit_length() - 1)
        low_type = np.dtype(f"u{next(w for w in (1, 2, 4, 8) if 8 * w >= self.low_bits)}")
        low = (values & np.uint64((1 << self.low_bits) - 1)).astype(low_type)
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        n_bits = (int(high[-1]) if self.size else 0) + self.size + 1
        bits = np.zeros(-(-n_bits // BLOCK_BITS) * BLOCK_BITS, np.uint8)
        bits[high + np.arange(self.size)] = 1
        ones = np.cumsum(bits.reshape(-1, BLOCK_BITS).sum(axis=1, dtype=np.int64))
        self.low, self.high, self.ones = mapped(low, np.packbits(bits), np.concatenate([[0], ones]))
        self.zeros = np.arange(len(self.ones)) * BLOCK_BITS - self.ones
        self.top = int(high[-1]) if self.size else -1

    def _select(self, k: np.ndarray, bit: int) -> np.ndarray:
        """Place of the k-th (from 0) bit of that value."""
        before = self.ones if bit else self.zeros
        block = np.searchsorted(before, k, "right") - 1
        bits = np.unpackbits(self.high.reshape(-1, BLOCK_BITS // 8)[block], axis=1) == bit
        return block * BLOCK_BITS + (np.cumsum(bits, axis=1, dtype=np.uint8) > (k - before[block])[:, None]).argmax(axis=1)

    def at(self, i: np.ndarray) -> np.ndarray:
        return (self._select(i, 1) - i).astype(np.uint64) << np.uint64(self.low_bits) | self.low[i].astype(np.uint64)

    def successor(self, x: np.ndarray, start: np.ndarray | int = 0, end: np.ndarray | int | None = None) -> np.ndarray:
        """Index of the first number not below each `x`, from `start` up to `end` (by
        default the size), which is returned if there is none."""
        x = x.astype(np.uint64)
        high = (x >> np.uint64(self.low_bits)).astype(np.int64)
        low = (x & np.uint64((1 << self.low_bits) - 1)).astype(self.low.dtype)
        inside = np.minimum(high, self.top)
        first = np.where(inside > 0, self._select(np.maximum(inside - 1, 0), 0) - inside + 1, 0)
        last = np.where(high > self.top, self.size, 0)
        here = np.flatnonzero(high <= self.top)
        last[here] = np.where(inside[here] < self.top, self._select(np.minimum(inside[here], self.top - 1).clip(0), 0) - inside[here], self.size)
        first = np.where(high > self.top, self.size, first)
        if end is not None:
            first, last = np.clip(first, start, end), np.clip(last, start, end)
        while len(open_ := np.flatnonzero(first < last)):
            middle = (first[open_] + last[open_]) // 2
            less = self.low[middle] < low[open_]
            first[open_[less]] = middle[less] + 1
            last[open_[~less]] = middle[~less]
        return first

    def find(self, x: np.ndarray, starts: np.ndarray | None = None, ends: np.ndarray | None = None, at_once: int = 1 << 18) -> np.ndarray:
        """Index of each `x`, or -1 where it is not in the sequence or in its range."""
        out = np.full(len(x), -1, np.int64)
        for at in range(0, len(x) if self.size else 0, at_once):
            here = slice(at, at + at_once)
            part = x[here].astype(np.uint64)
            end = self.size if ends is None else ends[here]
            i = self.successor(part) if ends is None else self.successor(part, starts[here], end)
            hit = np.flatnonzero(i < end)
            hit = hit[self.at(i[hit]) == part[hit]]
            out[at + hit] = i[hit]
        return out


class Trie:
    """Smoothed probabilities of a word after a context.

    A pair keeps its count less `DISCOUNT`, as a share of its context's total;
    what all discounts of a context free up is its weight for the shorter model.
    """

    DISCOUNT = 0.8

    def __init__(self, contexts: np.ndarray, kinds: np.ndarray, words: np.ndarray, counts: np.ndarray) -> None:
        """`contexts` are sorted hashes, each followed by as many words as `kinds` says.
        Its words are 32-bit hashes, sorted, and have counts above 0."""
        n = len(contexts)
        context_of = np.repeat(np.arange(n), kinds)
        total = np.bincount(context_of, counts, n)
        self.contexts = RisingNumbers(contexts)
        ends = np.cumsum(kinds, dtype=np.int64)
        self.pointers = RisingNumbers(np.concatenate([[0], ends]))
        steps = words.astype(np.uint64) + np.uint64(1)
        before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(steps[ends - 1], dtype=np.uint64)])
        self.words = RisingNumbers(before[context_of] + steps)
        share = np.maximum(counts - self.DISCOUNT, 0) / np.maximum(total, 1)[context_of]
        self.totals, self.weights, self.shares = mapped(
            total.astype(np.int64), quantise(self.DISCOUNT * kinds / np.maximum(total, 1)), quantise(share))

    def of_contexts(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number (-1: unknown), count and coded weight of each context."""
        i = self.contexts.find(hashes)
        known = i >= 0
        totals, weights = np.zeros(len(i), np.int64), np.full(len(i), quantise(np.ones(1))[0])
        totals[known], weights[known] = self.totals[i[known]], self.weights[i[known]]
        return i, totals, weights

    def of_words(self, contexts: np.ndarray, kinds: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Coded share of each word after its context; 0 if unseen. The contexts are
        given by number, each followed by as many of the words as `kinds` says."""
        out = np.zeros(len(words), np.uint8)
        known = np.flatnonzero(contexts >= 0)
        starts, ends, before = (np.zeros(len(contexts), kind) for kind in (np.int64, np.int64, np.uint64))
        starts[known], ends[known] = self.pointers.at(contexts[known]), self.pointers.at(contexts[known] + 1)
        later = np.flatnonzero(starts > 0)
        before[later] = self.words.at(starts[later] - 1)
        i = self.words.find(np.repeat(before, kinds) + words.astype(np.uint64) + np.uint64(1), np.repeat(starts, kinds), np.repeat(ends, kinds))
        out[i >= 0] = self.shares[i[i >= 0]]
        return out
