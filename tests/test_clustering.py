"""Clustering against brute-force NumPy on small catalogues, and the laws of learned clusterings."""

from __future__ import annotations

import numpy as np
import pytest

from cadenza.operators.clustering import davies_bouldin_index, silhouettes
from cadenza.plans.catalogue import recommendation_catalogue


@pytest.fixture(scope="module")
def points(spark, sf0001):
    cat, _ = recommendation_catalogue(spark, sf0001)
    pdf = cat.select("track_id", "features", "macro_genre").toPandas()
    return pdf, np.stack(pdf["features"].to_numpy())


def _silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    out = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == l].mean() for l in set(labels) if l != labels[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return np.array(out)


def test_silhouettes_of_several_labellings_across_blocks(spark):
    rng = np.random.default_rng(3)
    x, a, b = rng.normal(size=(700, 9)), rng.integers(0, 4, 700), rng.integers(0, 3, 700)
    x[1] = x[0]
    rows = [(f"t{i:03d}", x[i].tolist(), int(a[i]), None if b[i] == 0 else f"b{b[i]}") for i in range(700)]
    df = spark.createDataFrame(rows, "track_id string, features array<double>, a int, b string")
    got = {(r.track_id, r.labelling): r.s for r in silhouettes(df, "track_id", "features", ["a", "b"], block=100).collect()}
    assert len(got) == 1400
    assert [got[f"t{i:03d}", "a"] for i in range(700)] == pytest.approx(_silhouette(x, a), abs=1e-9)
    labelled = np.flatnonzero(b)
    assert [got[f"t{i:03d}", "b"] for i in labelled] == pytest.approx(_silhouette(x[labelled], b[labelled]), abs=1e-9)
    assert all(got[f"t{i:03d}", "b"] is None for i in np.flatnonzero(b == 0))


def test_davies_bouldin_of_several_labellings_equals_that_of_each(spark):
    rng = np.random.default_rng(4)
    rows = [(rng.normal(size=9).tolist(), int(rng.integers(0, 3)), name) for name in ("x", "y") for _ in range(60)]
    df = spark.createDataFrame(rows, "features array<double>, label int, labelling string")
    both = {(r.labelling, r.label): r.davies_bouldin for r in davies_bouldin_index(df, "label", by=["labelling"]).collect()}
    for name in ("x", "y"):
        for r in davies_bouldin_index(df.filter(df.labelling == name), "label").collect():
            assert both[name, r.label] == pytest.approx(r.davies_bouldin)
