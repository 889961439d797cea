"""A compressed full-text index over word sequences: BWT in a wavelet matrix, searched backwards.

All queries of a batch advance in step, so each rank lookup is one NumPy
expression over many passages.
"""

from __future__ import annotations

import numpy as np

from cadenza.llm.words import rolling


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Suffix order by prefix doubling; symbols are small non-negative numbers."""
    n, width = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        second = np.zeros(n, dtype=np.int64)
        second[: max(0, n - width)] = rank[width:] + 1
        pair = rank * (n + 1) + second
        order = np.argsort(pair, kind="stable")
        fresh = np.concatenate([[0], np.cumsum(pair[order][1:] != pair[order][:-1])])
        rank = np.empty(n, dtype=np.int64)
        rank[order] = fresh
        if fresh[-1] == n - 1:
            return order
        width *= 2


class WaveletMatrix:
    """Counts of a symbol before a position, from packed bits with a running count per 64 of them."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        self.depth = max(1, int(size - 1).bit_length())
        for level in reversed(range(self.depth)):
            bits = (symbols >> level & 1).astype(bool)
            packed = np.packbits(np.concatenate([bits, np.zeros(64 + -len(bits) % 64, dtype=bool)]), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((level, packed, before, int(np.sum(~bits))))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.begin = self._walk(np.arange(size), np.zeros(size, dtype=np.int64))

    def _walk(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, packed, before, zeros in self.levels:
            word = at >> 6
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbol >> level & 1, zeros + ones, at - ones)
        return at

    def count(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each `symbol` stands before position `at`."""
        return self._walk(symbol, at) - self.begin[symbol]


class PassageIndex:
    """An FM-index of passages, each with the number of its document."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray, documents: np.ndarray, width: int):
        """`words` holds all passages' word hashes one after another, passage i from offsets[i] on."""
        count = len(documents)
        self.offsets, self.documents, self.width = offsets, documents, width
        known, ranks = np.unique(words, return_inverse=True)
        self.words = ranks.astype(np.int64) + count
        # each passage ends in a mark of its own, smaller than any word
        text = np.insert(self.words, offsets[1:], np.arange(count))
        order = suffix_array(text)
        size = count + len(known)
        self.bwt = WaveletMatrix(text[order - 1], size)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])
        self.length = len(text)
        owner = np.repeat(np.arange(count), np.diff(offsets) + 1)[order]
        self.shorter = self._blocks(text, order, width - 1)
        self.full = self._blocks(text, order, width)
        self.first = np.minimum.reduceat(documents[owner], self.full[:-1])

    def _blocks(self, text: np.ndarray, order: np.ndarray, width: int) -> np.ndarray:
        """Where suffixes with the same first `width` symbols begin, and the end."""
        padded = np.concatenate([text, len(text) + np.arange(width) + text.max(initial=0)]).astype(np.uint64)
        key = rolling(padded, width)[: len(text)][order]
        return np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(text)]])

    def first_documents(self) -> np.ndarray:
        """For each word that starts a window of `width` words in its passage, the smallest document with that window; -1 elsewhere.

        Passages stream from their last word to their first. The interval of
        suffixes that match grows by one word to the left; once `width` words
        match, it is widened to drop the last one.
        """
        out = np.full(len(self.words), -1, dtype=np.int64)
        sizes = np.diff(self.offsets)
        low, high = np.zeros(len(sizes), dtype=np.int64), np.full(len(sizes), self.length, dtype=np.int64)
        for step in range(int(sizes.max(initial=0))):
            live = np.flatnonzero(sizes > step)
            at = self.offsets[1:][live] - 1 - step
            symbol, lo, hi = self.words[at], low[live], high[live]
            if step >= self.width:
                block = np.searchsorted(self.shorter, lo, "right") - 1
                lo, hi = self.shorter[block], self.shorter[block + 1]
            lo, hi = self.smaller[symbol] + self.bwt.count(symbol, lo), self.smaller[symbol] + self.bwt.count(symbol, hi)
            low[live], high[live] = lo, hi
            if step >= self.width - 1:
                out[at] = self.first[np.searchsorted(self.full, lo, "right") - 1]
        return out
