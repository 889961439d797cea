"""Training-size sweeps of the popularity forest.

The split and sizing rules do not depend on the forest, so a small forest
keeps these checks quick; the row counts are compared with a direct
computation over the modelling table.
"""

from __future__ import annotations

import hashlib
import math

from cadenza.plans import exploration, learning
from cadenza.plans.catalogue import catalogue_stages

SMALL_FOREST = {"numTrees": 5, "maxDepth": 5, "seed": 42}


def _h(track_id: str) -> int:
    return int(hashlib.md5(f"42:{track_id}".encode()).hexdigest()[:8], 16)


def test_train_fraction_sweep_counts(spark, sf0001):
    out = learning.train_fraction_sweep(spark, sf0001, SMALL_FOREST).orderBy("train_share").collect()
    bins = exploration.quantile_bins(spark, sf0001).groupBy("bin").count().collect()
    total = sum(r["count"] for r in bins)
    assert [r["train_share"] for r in out] == list(learning.SWEEP_SHARES)
    for r in out:
        expected = sum(math.floor(r["train_share"] * b["count"] + 0.5) for b in bins)
        assert r["train_rows"] == expected
        assert r["train_rows"] + r["test_rows"] == total
        assert r["test_r2"] <= 1
    assert all(a["train_rows"] < b["train_rows"] for a, b in zip(out, out[1:]))


def test_learning_curve_sizes(spark, sf0001):
    out = learning.learning_curve(spark, sf0001, SMALL_FOREST).orderBy("size").collect()
    rows = catalogue_stages(spark, sf0001).model.select("track_id").collect()
    ordered = sorted((_h(r["track_id"]), r["track_id"]) for r in rows)
    train = [t for h, t in ordered if h >= 0.2 * 4294967296.0]
    sizes = [sum(1 for i in range(len(train)) if i % 3 != f) for f in range(3)]
    assert [r["size"] for r in out] == list(learning.CURVE_SIZES)
    for r in out:
        assert r["rows"] == round(sum(math.floor(r["size"] * m + 0.5) for m in sizes) / 3)
        assert r["train_r2_mean"] <= 1 and r["validation_r2_mean"] <= 1
        assert r["train_r2_sd"] >= 0 and r["validation_r2_sd"] >= 0
    assert out[-1]["rows"] == round(2 * len(train) / 3)
    assert all(a["rows"] < b["rows"] for a, b in zip(out, out[1:]))
