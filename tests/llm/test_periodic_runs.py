"""Periodic runs against brute force, on small texts made up for these tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from cadenza.llm.periodic_runs import find_runs, run_digests, runs_of_words

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(words: list, min_length: int = 6, repeats: int = 4) -> list[tuple[int, int, int]]:
    """Every maximal stretch with each period; of equal stretches the smallest period stays."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(min_length, repeats * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up_words(rng: random.Random) -> list[int]:
    """Numbers for words: noise over a small alphabet, with repeated units of several lengths."""
    out: list[int] = []
    while len(out) < rng.randint(0, 120):
        unit = [rng.randint(0, rng.choice([1, 2, 50])) for _ in range(rng.randint(1, 7))]
        out += (unit * rng.randint(1, 9))[: rng.randint(1, 60)]
    return out


@pytest.mark.parametrize(("min_length", "repeats"), [(6, 4), (2, 2), (9, 3)])
def test_batches_of_words(min_length, repeats):
    rng = random.Random(min_length)
    for _ in range(150):
        texts = [made_up_words(rng) for _ in range(rng.randint(1, 6))]
        first = np.cumsum([0, *map(len, texts)])
        words = np.array([w for t in texts for w in t], dtype=np.uint64)
        want = [(int(first[i]) + s, n, p) for i, t in enumerate(texts) for s, n, p in brute_force(t, min_length, repeats)]
        assert [tuple(r) for r in runs_of_words(words, first, min_length, repeats).tolist()] == want


def test_very_long_run():
    words = np.concatenate([np.zeros(100_000), [1], np.zeros(100_000)]).astype(np.uint64)
    assert runs_of_words(words, np.array([0, len(words)])).tolist() == [[0, 100_000, 1], [100_001, 100_000, 1]]


def test_texts(spark):
    rng = random.Random(4)
    texts = [None, "", " \t\n", "one", "ha " * 9, "ha\n" * 5, "  á b\tc " * 8 + "á", "x " * 5 + "y " * 6]
    texts += [rng.choice([" ", "\n", " \t"]).join(f"w{w}" for w in made_up_words(rng)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)] * 2, "doc_id long, text string, runs string").repartition(3)
    rows = find_runs(docs).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        words = WORDS.findall(texts[row.doc_id] or "")
        runs = brute_force(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert (row.text, row.n_words, [tuple(r) for r in row.runs]) == (texts[row.doc_id], len(words), runs)
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    best = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_digests(docs).collect()}
    for i, text in enumerate(texts):
        runs = brute_force(WORDS.findall(text or ""))
        top = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        assert best[i] == (len(runs), *top, 1000 * top[1] // top[2] if runs else None)
    assert find_runs(docs.limit(0)).count() == 0
