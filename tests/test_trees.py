"""Tree explanations against every subset of features, and their laws on a fitted forest."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from cadenza.operators.trees import Trees, mean_prediction, path_features, shapley_values


def random_trees(rng: np.random.Generator, count: int, width: int, depth: int) -> Trees:
    """Trees with random splits; features may come again on a path, and some branches have no rows."""
    nodes: list[list[float]] = []

    def grow(level: int, rows: int) -> int:
        at = len(nodes)
        nodes.append([0, 0, -1, -1, rng.normal(), rows])
        if level < depth and rng.random() < 0.9:
            nodes[at][:2] = [rng.integers(width), rng.normal()]
            low = int(rng.integers(0, rows + 1))
            nodes[at][2], nodes[at][3] = grow(level + 1, low), grow(level + 1, rows - low)
        return at

    roots = [grow(0, 60) for _ in range(count)]
    feature, threshold, left, right, value, rows = map(np.array, zip(*nodes))
    return Trees(np.array(roots), feature.astype(int), threshold, left.astype(int), right.astype(int), value, rows.astype(int))


def set_value(trees: Trees, node: int, x: np.ndarray, known: set[int]) -> float:
    """The prediction when only `known` features decide; the others split by training rows."""
    if trees.left[node] < 0:
        return trees.value[node]
    low, high = (set_value(trees, child[node], x, known) for child in (trees.left, trees.right))
    if trees.feature[node] in known:
        return low if x[trees.feature[node]] <= trees.threshold[node] else high
    if not trees.rows[node]:
        return 0.0
    return (trees.rows[trees.left[node]] * low + trees.rows[trees.right[node]] * high) / trees.rows[node]


@pytest.mark.parametrize(("width", "depth"), [(1, 3), (3, 6), (6, 5)])
def test_values_equal_the_mean_over_all_subsets(width, depth):
    rng = np.random.default_rng(width)
    for _ in range(6):
        trees = random_trees(rng, 2, width, depth)
        x = rng.normal(size=(5, width))
        x[0, 0] = np.nan
        got = shapley_values(trees, width)(x)
        for row, found in zip(x, got):
            for f in range(width):
                others, want = [g for g in range(width) if g != f], 0.0
                for size in range(width):
                    share = math.factorial(size) * math.factorial(width - 1 - size) / math.factorial(width) / len(trees.root)
                    for known in itertools.combinations(others, size):
                        want += share * sum(set_value(trees, r, row, {*known, f}) - set_value(trees, r, row, {*known}) for r in trees.root)
                assert found[f] == pytest.approx(want, abs=1e-8)
        assert np.allclose(got.sum(axis=1) + mean_prediction(trees), trees.value[trees.leaves(x)].mean(axis=1), atol=1e-8)
        assert max(path_features(trees, r) for r in trees.root) <= width
