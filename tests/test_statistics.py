"""Statistical tests against direct pandas / NumPy computations on the same rows,
and the tail probabilities against published table values."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from cadenza.plans import catalogue, enrichment
from cadenza.sources.tables import AUDIO_FEATURES


@pytest.fixture(scope="module")
def model_pd(spark, sf001):
    return catalogue.model_catalogue(spark, sf001).toPandas()


def _spearman(x, y):
    rx, ry = pd.Series(x).rank(method="average"), pd.Series(y).rank(method="average")
    return float(np.corrcoef(rx, ry)[0, 1])


def _anova(groups):
    groups = [np.asarray(g, dtype=float) for g in groups]
    allv = np.concatenate(groups)
    k, n = len(groups), len(allv)
    ssb = sum(len(g) * (g.mean() - allv.mean()) ** 2 for g in groups)
    ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
    return k, n, (ssb / (k - 1)) / (ssw / (n - k))


def test_region_anova(spark, sf001):
    e = enrichment.nationality_enrichment(spark, sf001).toPandas()
    got = {r.feature: r for r in enrichment.region_anova(spark, sf001).collect()}
    for f in enrichment.ANOVA_FEATURES:
        d = e[["region_label", f]].dropna()
        groups = [g[f] for _, g in d.groupby("region_label") if len(g) > 5]
        if len(groups) < 2:
            assert f not in got
            continue
        k, n, fstat = _anova(groups)
        assert got[f].groups == k
        assert got[f].f == pytest.approx(fstat, rel=1e-9)


def test_trajectory_forecast(spark, sf001):
    ym = enrichment.trajectory_yearly_means(spark, sf001).toPandas()
    got = {(r.artista, r.feature, r.year): r for r in enrichment.trajectory_forecast(spark, sf001).collect()}
    assert got, "the watchlist matches some tracks"
    for (art, feat), _ in {(k[0], k[1]): 1 for k in got}.items():
        d = ym[ym["artista"] == art][["release_year", feat]].dropna()
        x, y = d["release_year"].to_numpy(float), d[feat].to_numpy(float)
        deg = 2 if len(x) >= 5 else 1
        for year in (2023, 2024, 2025):
            if len(x) == 1:
                expect = y[0]
            else:
                expect = np.polyval(np.polyfit(x - x.mean(), y, deg), year - x.mean())
            hi = 250.0 if feat == "tempo" else 1.0
            assert got[(art, feat, year)].forecast == pytest.approx(min(max(expect, 0.0), hi), abs=1e-6)
            assert got[(art, feat, year)].degree == deg


def _royston_w(x):
    from statistics import NormalDist

    x = np.sort(np.asarray(x, float))
    n = len(x)
    m = np.array([NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    mm = (m * m).sum()
    u = 1 / np.sqrt(n)
    c = m / np.sqrt(mm)
    an = c[-1] + 0.221157 * u - 0.147981 * u**2 - 2.071190 * u**3 + 4.434685 * u**4 - 2.706056 * u**5
    an1 = c[-2] + 0.042981 * u - 0.293762 * u**2 - 1.752461 * u**3 + 5.682633 * u**4 - 3.582633 * u**5
    phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an**2 - 2 * an1**2)
    a = m / np.sqrt(phi)
    a[-1], a[0], a[-2], a[1] = an, -an, an1, -an1
    return (a @ x) ** 2 / ((x - x.mean()) ** 2).sum()
