"""Periodic runs: stretches of words that repeat with a fixed period, such as a line pasted over and over.

A run of period q and length n is a pair of equal passages, q words apart and
n - q words long, that can be extended neither to the left nor to the right: a
maximal pair. All such pairs are read off a suffix tree of the text, built
bottom-up as intervals of the sorted suffixes with a common prefix. Every
interval keeps where its prefix occurs, in order, and the class of each
occurrence, the word to its left. When intervals join, only neighbouring
occurrences of different classes from different children form pairs. If their
distance is short against the prefix, the pair is exactly a run with its
smallest period; nothing needs to be extended or compared afterwards.

Only words in passages that repeat nearby can be part of a run, so the tree
covers these alone. Each text is handled in one task, without a shuffle.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.frames import append_columns
from cadenza.llm.words import hash_spans, mix, rolling, text_bytes, text_of, word_spans

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def shortest_match(min_length: int, repeats: int) -> int:
    """The least length of the two equal passages of any run."""
    return min(max(min_length - q, (repeats - 1) * q) for q in range(1, max(2, min_length)))


def repeating_stretches(words: np.ndarray, first: np.ndarray, width: int, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the stretches of words that may hold runs: every run lies in one of them.

    Each word of a run is in a passage of `width` words that comes again within
    a period. Stretches shorter than `repeats` times all such distances go.
    """
    none = np.zeros(0, dtype=np.int64)
    if len(words) < width:
        return none, none
    text = text_of(first)
    grams = mix(rolling(words, width) + text[: len(words) - width + 1].astype(np.uint64))
    order = np.argsort(grams, kind="stable")
    here, there = order[:-1], order[1:]
    near = (grams[here] == grams[there]) & (text[there] == text[np.minimum(there + width - 1, len(words) - 1)])
    here, gap = here[near], (there - here)[near]
    near = gap * repeats <= np.diff(first)[text[here]]
    here, gap = here[near], gap[near]
    if not len(here):
        return none, none
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for at in (here, here + gap):
        np.add.at(change, at, 1)
        np.add.at(change, at + width, -1)
    covered = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
    begin, end = np.flatnonzero(covered[1:] & ~covered[:-1]), np.flatnonzero(covered[:-1] & ~covered[1:])
    # texts that touch are cut apart
    cuts = first[1:-1][covered[first[1:-1]] & covered[first[1:-1] + 1]]
    begin, end = np.union1d(begin, cuts), np.union1d(end, cuts)
    closest = np.full(len(begin), len(words))
    np.minimum.at(closest, np.searchsorted(begin, here, "right") - 1, gap)
    kept = closest * repeats <= end - begin
    return begin[kept], end[kept]


def sorted_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes, and how many symbols each shares with the next one.

    Prefix doubling sorts only suffixes that are still equal to another. The
    last symbol of every passage must occur once.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    slots, key = np.arange(n), symbols[order]
    rank, levels, width = np.zeros(n, dtype=np.int64), [], 1
    while len(slots):
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        levels.append(rank.astype(np.int32))
        alone = new & np.concatenate([new[1:], [True]])
        slots = slots[~alone]
        at = order[slots]
        key = rank[at] * n + rank[np.minimum(at + width, n - 1)]
        sort = np.argsort(key, kind="stable")
        order[slots], key = at[sort], key[sort]
        width *= 2
    shared = np.zeros(n, dtype=np.int64)
    a, b = order[:-1], order[1:]
    for step in reversed(range(len(levels))):
        same = levels[step][np.minimum(a + shared[:-1], n - 1)] == levels[step][np.minimum(b + shared[:-1], n - 1)]
        shared[:-1] += same * (1 << step)
    return order, shared


class _Occurrences:
    """Where the common prefix of an interval occurs, and the one class of all occurrences (None: several)."""

    __slots__ = ("places", "group", "ordered")

    def __init__(self, place: int, group: int):
        self.places, self.group, self.ordered = [place], group, True


def _join(parts: list[_Occurrences], length: int, left: list[int], min_length: int, repeats: int, runs: list[tuple[int, int, int]]) -> _Occurrences:
    """Merge the children of an interval with a prefix of `length` words into the largest; add the runs found to `runs`."""
    large = max(parts, key=lambda part: len(part.places))
    if large.group is not None and all(part.group == large.group for part in parts):
        for part in parts:
            if part is not large:
                large.places += part.places
        large.ordered = False
        return large
    if not large.ordered:
        large.places.sort()
    child = {place: i for i, part in enumerate(parts) if part is not large for place in part.places}
    places = large.places
    if 8 * len(child) < len(places):
        for place in child:
            insort(places, place)
    else:
        places += child
        places.sort()
    for place in child:
        k = bisect_left(places, place)
        for a, b in zip(places[max(0, k - 1) : k + 1], places[max(1, k) : k + 2]):
            # a pair of two small children is met from its later place
            if left[a] != left[b] and child.get(a) != child.get(b) and (b == place or b not in child):
                period = b - a
                if length >= (repeats - 1) * period and length + period >= min_length:
                    runs.append((a, length + period, period))
    large.group, large.ordered = None, True
    return large


def maximal_pairs(order: np.ndarray, shared: np.ndarray, left: np.ndarray, min_length: int, repeats: int) -> list[tuple[int, int, int]]:
    """Runs as (start, length, period), from the sorted suffixes and the class of the word before each."""
    least = shortest_match(min_length, repeats)
    classes, runs = left.tolist(), []
    open_intervals: list[tuple[int, list[_Occurrences]]] = []
    for place, length in zip(order.tolist(), shared.tolist()):
        node = _Occurrences(place, classes[place])
        while open_intervals and open_intervals[-1][0] > length:
            prefix, parts = open_intervals.pop()
            parts.append(node)
            node = _join(parts, prefix, classes, min_length, repeats, runs)
        if open_intervals and open_intervals[-1][0] == length:
            open_intervals[-1][1].append(node)
        elif length >= least:
            open_intervals.append((length, [node]))
    return runs


def runs_of_words(words: np.ndarray, first: np.ndarray, min_length: int = 6, repeats: int = 4) -> np.ndarray:
    """All runs of a batch of texts as rows (first word in the batch, length, period), by start, then period."""
    begin, end = repeating_stretches(words, first, shortest_match(min_length, repeats), repeats)
    if not len(begin):
        return np.zeros((0, 3), dtype=np.int64)
    # the stretches one after another, each with an end mark of its own; words of two stretches never match
    sizes = end - begin + 1
    offset = np.cumsum(sizes) - sizes
    stretch = np.repeat(np.arange(len(begin)), sizes)
    source = np.arange(sizes.sum()) + (begin - offset)[stretch]
    marks = offset + sizes - 1
    salted = mix(words[np.minimum(source, len(words) - 1)] + mix(stretch.astype(np.uint64)))
    known, symbols = np.unique(salted, return_inverse=True)
    symbols = symbols.astype(np.int64)
    left = np.concatenate([[0], symbols[:-1]])
    # what stands before a stretch is no word of it, so its class is its own
    left[offset] = -1
    symbols[marks] = len(known) + np.arange(len(marks))
    found = maximal_pairs(*sorted_suffixes(symbols), left, min_length, repeats)
    runs = np.array(found, dtype=np.int64).reshape(-1, 3)
    runs[:, 0] = source[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(docs: DataFrame, min_length: int = 6, repeats: int = 4) -> DataFrame:
    """`docs` with n_words, `runs` and `collapsed`; all other columns stay.

    `runs` lists every stretch of at least `min_length` words that holds its
    smallest period `repeats` times or more and that no neighbouring word
    extends, as (start, length, period) in words from 0, by start and period.
    `collapsed` is the text with one period of each run, words joined by one
    space. A word is what stands between ASCII blanks. Null and empty texts
    have no words, no runs and an empty `collapsed`. Rows are handled one by
    one, so repeated rows stay.
    """

    def make():
        def batch(texts: pa.Array) -> list[pa.Array]:
            raw, offsets = text_bytes(texts)
            starts, ends, first = word_spans(raw, offsets)
            runs = runs_of_words(hash_spans(raw, starts, ends), first, min_length, repeats)
            text = np.searchsorted(first, runs[:, 0], "right") - 1
            bounds = np.searchsorted(text, np.arange(len(first)))
            columns = [runs[:, 0] - first[text], runs[:, 1], runs[:, 2]]
            listed = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], RUN.names))
            change = np.zeros(len(starts) + 1, dtype=np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            return [pa.array(np.diff(first), pa.int64()), listed, _joined(raw, offsets, starts, ends, first, np.cumsum(change)[:-1] == 0)]

        return batch

    return append_columns(docs, [F.col("text")], make, [("n_words", T.LongType()), ("runs", T.ArrayType(RUN)), ("collapsed", T.StringType())])


def _joined(raw: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each text's words where `kept` holds, joined by one space."""
    at = np.flatnonzero(kept)
    text = text_of(first)[at]
    change = np.zeros(len(raw) + 1, dtype=np.int8)
    change[starts[at]] = 1
    change[ends[at]] -= 1
    stays = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    # where another kept word of the same text follows, a blank follows too
    blanks = ends[at[:-1][text[1:] == text[:-1]]]
    raw = raw.copy()
    raw[blanks], stays[blanks] = 32, True
    sizes = np.concatenate([[0], np.cumsum(stays, dtype=np.int64)])[offsets]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(raw[stays])]).cast(pa.string())


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, its strongest run and checksums of all runs and of the collapsed text.

    The strongest run has the greatest length for its period; ties go to the
    smallest start, then period. Its columns are null where there is none.
    """
    found = find_runs(docs.select("doc_id", "text")).drop("text")
    strength = F.transform("runs", lambda r: F.struct((r.length / r.period).alias("exponent"), (-r.start).alias("s"), (-r.period).alias("p"), r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("best", F.array_max(strength)["run"]).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
