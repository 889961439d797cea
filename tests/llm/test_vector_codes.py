"""Vector codes against a plain Lloyd iteration over all distances, on vectors made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pytest

from cadenza.llm.vector_codes import BoxTree, assign, encode_vectors, fit_codebooks, tree_depth, tree_order, vector_codes


def plain_codebooks(rows: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[list[list[list[int]]], list[list[int]], list[int]]:
    """Codebooks, codes and errors from every distance; `rows` are whole numbers ordered by id."""
    width = rows.shape[1] // parts
    books, codes, errors = [], [], [0] * len(rows)
    for part in range(parts):
        points = [[int(x) for x in r[part * width : (part + 1) * width]] for r in rows]
        book = points[:entries]
        distance = lambda p, e: sum((x - y) ** 2 for x, y in zip(p, e))
        for turn in range(rounds + 1):
            near = [min(range(len(book)), key=lambda e: (distance(p, book[e]), e)) for p in points]
            for e in range(len(book)) if turn < rounds else ():
                own = [p for p, n in zip(points, near) if n == e]
                if own:
                    book[e] = [sum(c) // len(own) for c in zip(*own)]
        books.append(book)
        codes.append(near)
        errors = [err + distance(p, book[n]) for err, p, n in zip(errors, points, near)]
    return books, [list(c) for c in zip(*codes)], errors


@pytest.mark.parametrize("spread", [0, 1, 5, 400])
def test_pruned_search_finds_the_nearest_entry(spread):
    rng = np.random.default_rng(spread)
    for size, entries, width in ((1, 1, 1), (37, 3, 2), (600, 16, 4), (900, 13, 8)):
        points = rng.integers(-spread, spread + 1, (size, width)) + 50 * rng.integers(0, 6, (size, 1))
        book = points[rng.integers(0, size, entries)] + rng.integers(0, 2, (entries, width))
        depth = tree_depth(size, 16)
        order = tree_order(points, depth)
        nearest, total, count = assign(BoxTree(points[order], depth), book)
        want = ((points[order][:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
        assert sorted(order) == list(range(size)) and (nearest == want).all()
        assert (count == np.bincount(want, minlength=entries)).all()
        assert all((total[e] == points[order][want == e].sum(axis=0)).all() for e in range(entries))


def test_codes_match_a_plain_iteration(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(9, 8))
    rows = [(i, [float(x) for x in centres[i % 9] + rng.normal(scale=0.1, size=8)], i % 3 or None, "own") for i in range(300)]
    rows += [(i, rows[5][1], 1, "own") for i in range(300, 340)]
    odd = [(-5, None, 1, "own"), (-4, [1.0, None] * 4, 1, "own"), (-3, [math.nan] * 8, 1, "own"), (-2, [math.inf] * 8, None, "own"), (-1, [], 2, "own")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, code string").repartition(5)
    books = fit_codebooks(vectors, parts=4, rounds=3)
    want_books, want_codes, want_errors = plain_codebooks(np.floor(np.array([r[1] for r in rows]) * 4096), 4, 16, 3)
    assert [b.tolist() for b in books] == want_books
    found = {r.vec_id: (r.code, r.error) for r in encode_vectors(vectors, books).collect()}
    assert found == {r[0]: ("".join(f"{c:02x}" for c in codes), e) for r, codes, e in zip(rows, want_codes, want_errors)}
    few = fit_codebooks(vectors.filter("vec_id in (-5, 3, 4)"), parts=20)
    assert [len(b) for b in few] == [2] * 8 and encode_vectors(vectors.limit(0), few).count() == 0
    assert fit_codebooks(vectors.limit(0)) == [] and encode_vectors(vectors, []).count() == 0


def test_table_of_vectors(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        table = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]
        table.sort(key=lambda r: r.vec_id)
        books, codes, errors = plain_codebooks(np.floor(np.array([r.embedding for r in table]) * 4096), 8, 16, 6)
        digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
        by_label: dict = {}
        for r, e in zip(table, errors):
            by_label[r.label] = by_label.get(r.label, 0) + e
        want = {(r.vec_id, "".join(f"{c:02x}" for c in code), e, by_label[r.label], digest) for r, code, e in zip(table, codes, errors)}
        assert {tuple(r) for r in vector_codes(spark, folder).collect()} == want
