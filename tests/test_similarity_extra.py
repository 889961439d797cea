"""Approximate neighbours meet their recall bound; list evaluation matches plain pandas."""

from __future__ import annotations

import numpy as np
import pytest

from cadenza.plans import similarity
from cadenza.plans.catalogue import recommendation_catalogue


def test_approximate_recall(spark, sf0001):
    exact = similarity.similar_tracks(spark, sf0001).toPandas()
    approx = similarity.similar_tracks_approx(spark, sf0001).toPandas()
    n = exact.seed_id.nunique()
    assert approx.seed_id.nunique() == n
    assert not approx.duplicated(["seed_id", "track_id"]).any()
    ex = exact.groupby("seed_id").track_id.apply(set)
    ap = approx.groupby("seed_id").track_id.apply(set)
    recall = np.mean([len(ex[s] & ap[s]) / min(10, n - 1) for s in ex.index])
    assert recall >= 0.9


def test_evaluate_similar_tracks(spark, sf0001):
    cat, _ = recommendation_catalogue(spark, sf0001)
    meta = cat.select("track_id", "macro_genre", "artists", "popularity", "features").toPandas().set_index("track_id")
    got = {r.method: r for r in similarity.evaluate_similar_tracks(spark, sf0001).collect()}
    lists = similarity.similar_tracks(spark, sf0001).toPandas()
    per = []
    for seed, g in lists.groupby("seed_id"):
        items = meta.loc[g.track_id]
        v = np.stack(items.features.to_numpy())
        u = v / np.where(np.linalg.norm(v, axis=1, keepdims=True) == 0, 1, np.linalg.norm(v, axis=1, keepdims=True))
        m = len(u)
        sims = [u[i] @ u[j] for i in range(m) for j in range(i + 1, m)]
        per.append((
            (items.macro_genre == meta.loc[seed, "macro_genre"]).mean(),
            items.artists.nunique() / m,
            items.popularity.mean(),
            0.0 if m < 2 else float(np.mean([1 - s for s in sims])),
        ))
    per = np.array(per)
    g = got["global"]
    assert g.seeds == len(meta)
    assert g.genre_coherence == pytest.approx(per[:, 0].mean())
    assert g.artist_diversity == pytest.approx(per[:, 1].mean())
    assert g.mean_popularity == pytest.approx(per[:, 2].mean())
    assert g.intra_list_diversity == pytest.approx(per[:, 3].mean(), abs=1e-9)
