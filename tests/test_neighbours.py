"""Exact neighbour search equals a brute-force ranking, with crowded cells split or not."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import types as T

from cadenza.operators import neighbours
from cadenza.operators.neighbours import nearest_neighbours


def _points(seed: int = 7):
    """A third of the rows sit on one spot (a hot cell), some repeat exactly, a few are zero."""
    rng = np.random.default_rng(seed)
    spread = rng.normal(size=(80, 4))
    hot = np.array([1.0, 0.5, -0.2, 0.3]) + rng.normal(scale=0.01, size=(40, 4))
    repeats = np.repeat(spread[:3], 4, axis=0)
    zeros = np.zeros((3, 4))
    vecs = np.vstack([spread, hot, repeats, zeros])
    ids = [f"t{i:03d}" for i in range(len(vecs))]
    genres = ["a" if i % 3 else "b" for i in range(len(vecs))]
    return ids, genres, vecs


def _frame(spark, ids, genres, vecs):
    schema = T.StructType([
        T.StructField("item_id", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ])
    return spark.createDataFrame([(i, g, [float(x) for x in v]) for i, g, v in zip(ids, genres, vecs)], schema)


def _brute(ids, genres, vecs, k, metric, block):
    ids = np.array(ids)
    out = {}
    norms = np.linalg.norm(vecs, axis=1)
    for q in range(len(ids)):
        cand = [j for j in range(len(ids)) if j != q and (not block or genres[j] == genres[q])]
        if metric == "cosine":
            denom = norms[q] * norms[cand]
            with np.errstate(divide="ignore", invalid="ignore"):
                s = np.where(denom == 0, 0.0, vecs[cand] @ vecs[q] / denom)
            key = -np.round(s, 9)
        else:
            s = np.linalg.norm(vecs[cand] - vecs[q], axis=1)
            key = np.round(s, 9)
        order = sorted(range(len(cand)), key=lambda m: (key[m], ids[cand[m]]))[:k]
        out[ids[q]] = [ids[cand[m]] for m in order]
    return out


@pytest.mark.parametrize("metric", ["cosine", "euclidean"])
@pytest.mark.parametrize("block", [False, True])
def test_matches_brute_force_with_salted_cells(spark, metric, block):
    ids, genres, vecs = _points()
    items = _frame(spark, ids, genres, vecs)
    queries = items.withColumnRenamed("item_id", "query_id")
    want = _brute(ids, genres, vecs, 5, metric, block)
    # cell_rows=4 splits every crowded cell into many salted groups; 10_000 keeps one group per cell
    for cell_rows in (4, 10_000):
        got = nearest_neighbours(
            queries, items, 5, dim=4, metric=metric, block=["genre"] if block else None,
            exclude_self=True, grid=(0, 1), cell_rows=cell_rows,
        ).toPandas()
        lists = {q: g.sort_values("rank").item_id.tolist() for q, g in got.groupby("query_id")}
        assert lists == want
        assert (got.groupby("query_id")["rank"].apply(sorted).map(tuple) == (1, 2, 3, 4, 5)).all()


@pytest.mark.parametrize("cos", [False, True])
def test_crowded_cell_is_searched_in_little_memory(cos):
    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(6000, 9))
    vecs[:500] = vecs[0]
    ids = [f"t{i:04d}" for i in range(len(vecs))]
    values = pa.array(list(vecs), pa.list_(pa.float64()))
    queries = pa.table({"_qid": ids, "_k": pa.array([10] * len(ids), pa.int32()), "_qvec": values})
    tracemalloc.start()
    found = neighbours._cell_kernel(1.4 if cos else 50.0, cos, True)(queries, pa.table({"_iid": ids, "_ivec": values})).to_pandas()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6 and len(found) == 10 * len(ids)
    lists = {q: g._iid.tolist() for q, g in found.groupby("_qid")}
    for q in (0, 499, 500, 5999):
        d = 1 - vecs @ vecs[q] / np.linalg.norm(vecs, axis=1) / np.linalg.norm(vecs[q]) if cos else np.linalg.norm(vecs - vecs[q], axis=1)
        assert lists[ids[q]] == [ids[i] for i in np.lexsort((ids, np.round(d, 9))) if i != q][:10]
