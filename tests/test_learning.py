"""Models: split gains and the multiway tree against plain pandas; laws of fitted models."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cadenza.plans import catalogue, learning

FEATURES = learning.CATEGORICAL


@pytest.fixture(scope="module")
def model_pd(spark, sf001):
    m = catalogue.model_catalogue(spark, sf001).toPandas()
    for f in FEATURES:
        m[f] = m[f].map(lambda v: str(v).lower() if isinstance(v, (bool, np.bool_)) else str(v))
    return m


def _entropy(y):
    p = np.bincount(y, minlength=2) / len(y)
    p = p[p > 0]
    return float(-(p * np.log2(p + 1e-9)).sum())


def _gain(d, f):
    return _entropy(d.is_popular.to_numpy()) - sum(len(g) / len(d) * _entropy(g.is_popular.to_numpy()) for _, g in d.groupby(f))


def test_split_gain(spark, sf001, model_pd):
    got = {(r.feature, r.criterion): r for r in learning.categorical_split_gain(spark, sf001).collect()}
    for f in FEATURES:
        assert got[(f, "entropy")].gain == pytest.approx(_gain(model_pd, f), abs=1e-9)
    best = max(FEATURES, key=lambda f: (round(_gain(model_pd, f), 12), -FEATURES.index(f)))
    assert got[(best, "entropy")].best


def _id3(d, used, path, out):
    y = d.is_popular.to_numpy()
    cands = [f for f in FEATURES if f not in used]
    gains = [(round(_gain(d, f), 12), -FEATURES.index(f), f) for f in cands]
    if y.min() == y.max() or not cands or max(gains)[0] <= 0:
        out[" AND ".join(path)] = (len(path), int(2 * y.sum() > len(y)), len(y))
        return
    f = max(gains)[2]
    for v, g in d.groupby(f):
        _id3(g, used + [f], path + [f"{f}={v}"], out)


def test_id3_rules(spark, sf001, model_pd):
    expect = {}
    _id3(model_pd, [], [], expect)
    got = {r.rule: (r.depth, r.prediction, r.rows) for r in learning.id3_rules(spark, sf001).collect()}
    assert got == expect


def test_popular_logistic_and_trees(spark, sf001):
    terms = {r.term: r.value for r in learning.popular_logistic(spark, sf001).collect()}
    assert set(terms) == {"intercept", "test_accuracy", *learning.AUDIO_FEATURES}
    assert 0.0 <= terms["test_accuracy"] <= 1.0
    tree = learning.popularity_tree(spark, sf001).toPandas()
    assert tree.prediction.between(0, 100).all()
    genre = learning.genre_tree(spark, sf001).toPandas()
    assert len(genre) == genre.track_id.nunique()
    mult = learning.genre_multinomial(spark, sf001).toPandas()
    assert mult.probability.between(0, 1).all() and not math.isnan(mult.probability.sum())


@pytest.mark.parametrize("query", ["popularity_tree", "genre_tree"])
def test_single_trees_are_grown_in_tasks(spark, sf0001, monkeypatch, query):
    grown, grow = [], learning.grow_trees
    monkeypatch.setattr(learning, "grow_trees", lambda *args: grown.append(grow(*args)) or grown[-1])
    found = getattr(learning, query)(spark, sf0001).toPandas()
    (tree,) = grown
    leaf = tree.left < 0
    assert leaf.sum() > 1 and tree.rows[leaf].min() >= 20
    if query == "popularity_tree":
        assert set(found.prediction) <= set(tree.value[leaf])
    else:
        genres = sorted(found.macro_genre.unique())
        assert len(genres) > 1 and (found.predicted == found.macro_genre).mean() > found.macro_genre.value_counts(normalize=True).max() / 2


def test_tree_complexity_laws(spark, sf0001):
    rows = {(r.min_leaf, r.alpha): r for r in learning.tree_complexity_sweep(spark, sf0001).collect()}
    assert len(rows) == 7
    for r in rows.values():
        assert r.nodes == 2 * r.leaves - 1
        assert 0.0 <= r.train_macro_f1 <= 1.0
        assert (r.root_feature is None) == (r.leaves == 1)
    sizes = [rows[(1, a)].nodes for a in (0.0, 0.001, 0.01, 0.05)]
    assert sizes == sorted(sizes, reverse=True)


def test_pruning_a_tree_with_many_leaves_is_quick():
    import time

    from cadenza.operators.trees import Trees

    # a full tree whose 32,768 leaves alternate between two classes
    size, inner = 2**16 - 1, 2**15 - 1
    left = np.where(np.arange(size) < inner, 2 * np.arange(size) + 1, -1)
    share = np.full((size, 2), 0.5)
    share[inner:] = np.eye(2)[np.arange(inner, size) % 2]
    rows = 2 ** (15 - np.floor(np.log2(np.arange(size) + 1)).astype(int))
    tree = Trees(np.zeros(1, int), np.zeros(size, int), np.zeros(size), left, np.where(left > 0, left + 1, -1), share, rows)
    started = time.monotonic()
    assert learning._pruned_summary(tree, 0.0)[1] == 2**15 and learning._pruned_summary(tree, 1.0)[1] == 1
    assert time.monotonic() - started < 20


def test_genre_forest_is_saved_and_tells_genres(spark, sf001):
    params = {"numTrees": 7, "maxDepth": 12, "minInstancesPerNode": 20, "seed": 1}
    forest, genres = learning.macro_forest(spark, sf001, params=params)
    again, _ = learning.macro_forest(spark, sf001, params=params)
    assert len(forest.trees.root) == 7 and (again.trees.value == forest.trees.value).all()
    test = learning.genre_rows(spark, sf001).filter("split = 'test'")
    found = forest.likeliest(test, ["track_id", "macro_genre"], genres).toPandas()
    assert len(found) == test.count() and set(found.predicted) <= set(genres)
    assert (found.predicted == found.macro_genre).mean() > found.macro_genre.value_counts(normalize=True).max()
