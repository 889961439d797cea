"""Boosted trees, the encoding they train on, and the laws of the popularity and genre models."""

from __future__ import annotations

import math

import numpy as np
import pytest
from cadenza.plans import modelling


def test_encoding_never_uses_the_row_itself(spark):
    rng = np.random.default_rng(3)
    rows = [(f"k{i}", ["a", "b", None, "rare"][min(3, i % 4 + (i == 2) * 9)] if i != 7 else "once", float(rng.integers(0, 100))) for i in range(120)]
    frame = spark.createDataFrame(rows, "key string, kind string, y double")
    found = modelling.cross_fitted_encoding(frame, "kind", "y", "key", "code", parts=3).selectExpr("*", "pmod(xxhash64(key), 3) part").collect()
    assert len(found) == len(rows)
    for r in found:
        others = [o.y for o in found if o.part != r.part]
        same = [o.y for o in found if o.part != r.part and o.kind == r.kind]
        prior, weight = sum(others) / len(others), 1 / (1 + math.exp(-(len(same) - 20) / 10))
        assert r.code == pytest.approx(weight * sum(same) / len(same) + (1 - weight) * prior if same else prior)
