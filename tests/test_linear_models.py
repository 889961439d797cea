"""Least-squares models against NumPy fits on the same rows and splits."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from cadenza.plans import modelling
from cadenza.plans.catalogue import catalogue_stages
from cadenza.sources.tables import AUDIO_FEATURES


def _h(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return modelling.linear_rows(spark, sf001).toPandas()


def _fit(d):
    X = np.column_stack([np.ones(len(d))] + [d[c].to_numpy(float) for c in AUDIO_FEATURES])
    return np.linalg.lstsq(X, d["popularity"].to_numpy(float), rcond=None)[0]


def _pred(b, d):
    return b[0] + sum(b[i + 1] * d[c].to_numpy(float) for i, c in enumerate(AUDIO_FEATURES))


def _scores(y, p):
    e = y - p
    return np.sqrt(np.mean(e * e)), np.mean(np.abs(e)), 1 - (e * e).sum() / ((y - y.mean()) ** 2).sum()


def test_popularity_linear(spark, sf001, rows):
    got = {r.term: r.value for r in modelling.popularity_linear(spark, sf001).collect()}
    b = _fit(rows[rows.split == "train"])
    assert got["intercept"] == pytest.approx(b[0], rel=1e-6, abs=1e-6)
    for i, c in enumerate(AUDIO_FEATURES):
        assert got[c] == pytest.approx(b[i + 1], rel=1e-6, abs=1e-6)
    test = rows[rows.split == "test"]
    rmse, mae, r2 = _scores(test["popularity"].to_numpy(float), _pred(b, test))
    assert got["test_rmse"] == pytest.approx(rmse, rel=1e-6)
    assert got["test_mae"] == pytest.approx(mae, rel=1e-6)
    assert got["test_r2"] == pytest.approx(r2, rel=1e-6)


def test_repeated_holdout(spark, sf001, rows):
    got = {(r.repeat, r.metric): r.value for r in modelling.repeated_holdout(spark, sf001).collect()}
    per = []
    for s in range(10):
        test_mask = rows.track_id.map(lambda k: _h(s, k) < 1073741824)
        b = _fit(rows[~test_mask])
        t = rows[test_mask]
        per.append(_scores(t["popularity"].to_numpy(float), _pred(b, t)))
        for m, v in zip(("rmse", "mae", "r2"), per[-1]):
            assert got[(s, m)] == pytest.approx(v, rel=1e-6)
    arr = np.array(per)
    for j, m in enumerate(("rmse", "mae", "r2")):
        assert got[(-1, m)] == pytest.approx(arr[:, j].mean(), rel=1e-6)
        assert got[(-2, m)] == pytest.approx(arr[:, j].std(ddof=0), rel=1e-5, abs=1e-9)


def test_cross_val_predict(spark, sf001, rows):
    got = modelling.cross_val_predict(spark, sf001).toPandas().set_index("track_id")
    order = rows.assign(h=rows.track_id.map(lambda k: _h(42, k))).sort_values(["h", "track_id"])
    # folds are numbered over all model rows, also those without every feature
    everyone = sorted((_h(42, r.track_id), r.track_id) for r in catalogue_stages(spark, sf001).model.select("track_id").collect())
    fold = {track: i % 5 for i, (_, track) in enumerate(everyone)}
    order["fold"] = order.track_id.map(fold)
    preds = {}
    for f in range(5):
        b = _fit(order[order.fold != f])
        part = order[order.fold == f]
        preds.update(dict(zip(part.track_id, _pred(b, part))))
    assert len(got) == len(order) < len(everyone)
    assert (got["fold"] == order.set_index("track_id")["fold"].loc[got.index]).all()
    for k, v in preds.items():
        assert got.loc[k, "prediction"] == pytest.approx(v, rel=1e-6, abs=1e-6)
    y = order.set_index("track_id").loc[got.index, "popularity"].to_numpy(float)
    rmse, mae, r2 = _scores(y, got["prediction"].to_numpy())
    assert got["rmse"].iloc[0] == pytest.approx(rmse, rel=1e-6)
    assert got["r2"].iloc[0] == pytest.approx(r2, rel=1e-6)
