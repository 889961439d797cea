"""Exact k-nearest-neighbour search by cosine similarity or Euclidean distance,
without an all-pairs join.

Cosine similarity of two non-zero vectors is the dot product of their unit
vectors, and on the unit sphere ``|u - v|^2 = 2 - 2 cos``: the k most similar
items are the k nearest unit vectors. The search therefore runs in rounds of
growing radius r:

* items are placed in grid cells of width 2r on a few coordinates of their
  unit vector;
* each query is copied only into the cells its r-ball touches (one or two per
  grid coordinate), then equi-joined to the items of those cells and of its
  block (for example its genre);
* candidates farther than r are dropped; a query with at least k remaining
  candidates inside a slightly smaller radius is finished, because every item
  not seen lies farther than r and therefore ranks strictly lower;
* unfinished queries go to the next round with a doubled radius.

Once the radius would reach sqrt(2) (similarity 0), the last round compares
the few remaining queries with every item of their block. Zero vectors, which
have similarity 0 with everything, always end up in that round.

Euclidean search works the same way on the raw vectors: cells of width 2r,
radius doubling, and an exhaustive last round for queries still unfinished
after `max_rounds` rounds (isolated points whose k-th neighbour is far away).

The join key is the block plus the grid cell, so a dense region of the space
splits over many keys. A cell that still holds more than `cell_rows` queries
or items (one genre or one point of the space carrying a large share of the
rows) is split by hash salts on both sides, so no scoring task grows with the
skew of the data.
Each round's result is checkpointed to the shared checkpoint folder, so a
lost executor only repeats the current round.
"""

from __future__ import annotations

import math
import sys
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import dot
from cadenza.session import cut_lineage

_FINAL = math.sqrt(2.0)
_TRACE = False
# Pairs whose distances are computed at a time: they stay in the processor cache.
_PAIRS = 1 << 19
# Most queries or items one cogrouped group may hold before the cell is salted.
_CELL_ROWS = 8192

# The per-cell kernel runs in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    found = column.combine_chunks()
    return found.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(found), -1)


def _units(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors and norms; a zero vector stays zero."""
    norm = np.sqrt((v * v).sum(axis=1))
    return v / np.where(norm == 0, 1, norm)[:, None], norm


def _bound(d2: np.ndarray, k: int) -> np.ndarray:
    """Per row, a value that at least k entries do not exceed, if there are so many: close to the k-th smallest."""
    n = d2.shape[1]
    if n <= k:
        return np.full(len(d2), np.inf)
    # the k-th smallest of the minima of many small groups is never below the k-th smallest entry
    size = max(1, min(16, n // (4 * k)))
    least = d2[:, : n // size * size].reshape(len(d2), size, -1).min(axis=1)
    return np.partition(least, k - 1, axis=1)[:, k - 1]


def _cell_kernel(r: float, cos: bool, exclude_self: bool):
    """Top-k candidates within radius r of every query of one grid cell, with NumPy.

    Returns per query its best candidates (ranked by the score rounded to 9
    decimals, then item id) and how many items lie inside the inner radius,
    which may be counted as fewer only if there are k of them. Distances come
    from matrix products; only pairs about as near as the k-th are scored.
    """
    inner = (r - 1e-6) ** 2

    def run(q: pa.Table, it: pa.Table) -> pa.Table:
        qid, iid = q.column("_qid").combine_chunks(), it.column("_iid").combine_chunks()
        rows, items, scores, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0, np.int64)]
        ks = q.column("_k").to_numpy().astype(np.int64)
        if len(q) and len(it):
            qv, iv = _vectors(q.column("_qvec")), _vectors(it.column("_ivec"))
            place = np.empty(len(iid), dtype=np.int64)
            place[pc.array_sort_indices(iid).to_numpy()] = np.arange(len(iid))
            own, same = None, 0
            if exclude_self:
                codes = pa.chunked_array([qid, iid]).combine_chunks().dictionary_encode().indices.to_numpy()
                own, codes = codes[: len(qid)], codes[len(qid) :]
                same = int(np.bincount(codes).max())
            if cos:
                (qu, qn), (iu, in_) = _units(qv), _units(iv)
                # a zero vector has similarity 0 with everything and is left to the last round
                right, extra = np.vstack([-2 * iu.T, np.where(in_ > 0, 2.0, np.inf)]), np.ones((len(qu), 1))
                scale = 1.0
            else:
                qu, right = qv, np.vstack([-2 * iv.T, (iv * iv).sum(axis=1), np.ones(len(iv))])
                extra = np.column_stack([np.ones(len(qv)), (qv * qv).sum(axis=1)])
                scale = float(right[-2].max() + extra[:, 1].max())
            left, step = np.hstack([qu, extra]), max(1, _PAIRS // len(it))
            for start in range(0, len(q), step):
                part = slice(start, start + step)
                d2 = left[part] @ right
                most = np.minimum(_bound(d2, int(ks[part].max()) + same), r * r)
                # room for rounding, so that ties are decided on exact scores
                most += 1e-8 * (1 + most) + 1e-12 * scale
                row, item = np.divmod(np.flatnonzero(d2 <= most[:, None]), len(it))
                row += start
                if exclude_self:
                    other = own[row] != codes[item]
                    row, item = row[other], item[other]
                if cos:
                    near = d2[row - start, item]
                    score = np.einsum("ij,ij->i", qv[row], iv[item]) / np.where(qn[row] > 0, qn[row] * in_[item], 1)
                    keep = (qn[row] > 0) & (near <= r * r + 1e-12)
                else:
                    near = ((qv[row] - iv[item]) ** 2).sum(axis=1)
                    score, keep = np.sqrt(near), near <= r * r + 1e-12
                row, item, near, score = row[keep], item[keep], near[keep], score[keep]
                rounded = np.round(score, 9)
                order = np.lexsort((place[item], -rounded if cos else rounded, row))
                row, item, near, score = row[order], item[order], near[order], score[order]
                first = np.flatnonzero(np.diff(row, prepend=-1))
                rank = np.arange(len(row)) - np.repeat(first, np.diff(first, append=len(row)))
                # the cell's inner count rides on its first row only, so sums over cells are exact
                count = np.zeros(len(row), dtype=np.int64)
                if len(first):
                    count[first] = np.add.reduceat((near <= inner).astype(np.int64), first)
                top = rank < ks[row]
                for found, column in ((rows, row), (items, item), (scores, score), (counts, count)):
                    found.append(column[top])
        row, item = np.concatenate(rows), np.concatenate(items)
        return pa.table({
            "_qid": qid.take(pa.array(row)), "_k": pa.array(ks[row], pa.int32()), "_iid": iid.take(pa.array(item)),
            "_score": np.concatenate(scores), "_inner": np.concatenate(counts),
        })

    return run


def _unit(vec: Column, dim: int) -> Column:
    n = F.sqrt(dot(vec, vec, dim))
    return F.when(n == 0, F.array_repeat(F.lit(0.0), dim)).otherwise(
        F.transform(vec, lambda x: x / n)
    )


def _with_unit(df: DataFrame, vec: str, dim: int) -> DataFrame:
    return df.withColumn("_unit", _unit(F.col(vec), dim)).withColumn(
        "_norm", F.sqrt(dot(F.col(vec), F.col(vec), dim))
    )


def nearest_neighbours(
    queries: DataFrame,
    items: DataFrame,
    k: int | str,
    *,
    query_id: str = "query_id",
    item_id: str = "item_id",
    query_vec: str = "features",
    item_vec: str = "features",
    dim: int = 9,
    metric: str = "cosine",
    block: list[str] | None = None,
    exclude: DataFrame | None = None,
    exclude_on: list[str] | None = None,
    exclude_self: bool = False,
    radius: float | None = None,
    grid: tuple[int, ...] = (0, 1, 3, 5),
    max_rounds: int = 8,
    approximate: bool = False,
    vectorised: bool = True,
    cell_rows: int = _CELL_ROWS,
) -> DataFrame:
    """For each query row, its k nearest items by cosine similarity or Euclidean distance.

    Arguments:
        queries: one row per query with `query_id`, `query_vec` and the block columns.
        items: one row per item with `item_id`, `item_vec` and the block columns.
        k: number of neighbours, or the name of a query column holding it.
        metric: 'cosine' (rank by similarity, highest first) or 'euclidean'
            (rank by distance, smallest first).
        block: columns both sides share; a query only sees items of its block.
        exclude: pairs that must not be returned, keyed on `exclude_on`
            (plain query columns other than `query_id`) plus `item_id`, for
            example everything a user heard.
        exclude_self: drop the item whose id equals the query id.
        radius: first search radius (on the unit sphere for cosine); it doubles per round.
        grid: vector coordinates used for the grid cells.
        max_rounds: radius doublings before the exhaustive last round.
        approximate: after `max_rounds`, keep the candidates already found for
            every query that has any, instead of searching exhaustively.
        vectorised: score each grid cell with a NumPy kernel (cogrouped cells)
            instead of joining pairs row by row.
        cell_rows: most queries or items one scored group holds; crowded
            cells are split into salted groups of about this size.

    Returns (query_id, rank, item_id, similarity) for cosine and
    (query_id, rank, item_id, distance) for Euclidean. Ranking uses the score
    rounded to 9 decimals, ties by item id; rank starts at 1.
    """
    cos = metric == "cosine"
    if metric not in ("cosine", "euclidean"):
        raise ValueError(f"unknown metric {metric!r}")
    block = list(block or [])
    r = radius if radius is not None else (0.6 if cos else 1.0)
    k_col = F.col(k) if isinstance(k, str) else F.lit(int(k))
    # A literal limit lets Spark cut each partition to its local top k before the shuffle.
    limit = F.col("_k") if isinstance(k, str) else F.lit(int(k))
    q = queries.select(
        F.col(query_id).alias("_qid"),
        F.col(query_vec).alias("_qvec"),
        k_col.alias("_k"),
        *[F.col(c) for c in block],
        *[F.col(c) for c in (exclude_on or []) if c not in block],
    )
    it = items.select(F.col(item_id).alias("_iid"), F.col(item_vec).alias("_ivec"), *[F.col(c) for c in block])
    if cos:
        q = _with_unit(q, "_qvec", dim).withColumnRenamed("_unit", "_qu").withColumnRenamed("_norm", "_qn")
        it = _with_unit(it, "_ivec", dim).withColumnRenamed("_unit", "_iu").withColumnRenamed("_norm", "_in")
    else:
        q = q.withColumn("_qu", F.col("_qvec"))
        it = it.withColumn("_iu", F.col("_ivec"))

    excl = None
    if exclude is not None:
        on = list(exclude_on or [])
        excl = cut_lineage(exclude.select(*[F.col(c) for c in on], F.col(item_id).alias("_iid")).distinct())

    if excl is not None and vectorised:
        # an upper bound on how many of a query's candidates can be excluded
        on = list(exclude_on or [])
        q = q.join(excl.groupBy(*on).agg(F.count("*").alias("_kx")), on, "left").fillna(0, subset=["_kx"])
    else:
        q = q.withColumn("_kx", F.lit(0).cast("long"))

    # both sides are read by every round, so they are materialised once
    it = cut_lineage(it)
    pending = cut_lineage(q)
    spec = _Spec(cos, block, tuple(d for d in grid if d < dim) or tuple(range(min(dim, 4))), dim, excl,
                 exclude_on or [], exclude_self, limit, vectorised, cell_rows)
    results: list[DataFrame] = []
    rounds = 0
    last = None
    while True:
        final = (cos and r >= _FINAL - 1e-9) or rounds >= max_rounds
        if final and approximate and last is not None:
            # keep what the widest round found; only queries with nothing go exhaustive
            partial = last.join(pending.select("_qid"), "_qid", "left_semi")
            results.append(partial.drop("_k", "_inner"))
            pending = cut_lineage(pending.join(partial.select("_qid").distinct(), "_qid", "left_anti"))
            if pending.isEmpty():
                break
        found = cut_lineage(_round(pending, it, r, final, spec))
        if final:
            results.append(found.drop("_k"))
            break
        done = found.filter(F.col("_inner") >= F.col("_k")).select("_qid").distinct()
        # (for vectorised rounds `_inner` already has the excluded items taken off)
        results.append(found.join(done, "_qid", "left_semi").drop("_k", "_inner"))
        last = found
        pending = cut_lineage(pending.join(done, "_qid", "left_anti"))
        if _TRACE:
            print(f"knn radius {r:.3f}: {pending.count()} queries left")
        if pending.isEmpty():
            break
        rounds += 1
        r = min(r * 2.0, _FINAL) if cos else r * 2.0

    out = reduce(DataFrame.unionByName, results)
    return out.select(
        F.col("_qid").alias(query_id),
        F.col("_rank").cast("int").alias("rank"),
        F.col("_iid").alias(item_id),
        F.col("_score").alias("similarity" if cos else "distance"),
    )


class _Spec:
    def __init__(self, cos, block, grid, dim, excl, exclude_on, exclude_self, limit, vectorised=True,
                 cell_rows=_CELL_ROWS):
        self.cos, self.block, self.grid, self.dim = cos, block, grid, dim
        self.excl, self.exclude_on, self.exclude_self, self.limit = excl, exclude_on, exclude_self, limit
        self.vectorised, self.cell_rows = vectorised, cell_rows


def salt_cells(q: DataFrame, it: DataFrame, keys: list[str], cell_rows: int) -> tuple[DataFrame, DataFrame]:
    """Split crowded cells into groups of at most about `cell_rows` queries and items.

    Per cell, queries are hashed into `_sq` salts and items into `_si` salts,
    with `_sq` and `_si` the cell's query and item counts over `cell_rows`.
    A query is copied to every item salt of its cell and an item to every
    query salt, so each (query, item) pair of the cell meets in exactly one
    group: the per-group top k lists and inner counts merge exactly as the
    per-cell ones do. Cells below the bound keep one group (both salts 0).
    """
    # key columns of the size table are renamed, so joins back to either side stay unambiguous
    renamed = [f"_h{j}" for j in range(len(keys))]
    nq = q.groupBy(*keys).agg(F.count("*").alias("_nq")).toDF(*renamed, "_nq")
    ni = it.groupBy(*keys).agg(F.count("*").alias("_ni"))
    # null-safe keys: the cogroup groups null block values together
    cond = [F.col(c).eqNullSafe(F.col(h)) for c, h in zip(keys, renamed)]
    sizes = ni.join(nq, cond).select(
        *renamed,
        F.ceil(F.col("_nq") / cell_rows).cast("int").alias("_sq"),
        F.ceil(F.col("_ni") / cell_rows).cast("int").alias("_si"),
    )
    hot = cut_lineage(sizes.filter((F.col("_sq") > 1) | (F.col("_si") > 1)))

    def attach(df: DataFrame) -> DataFrame:
        # each side joins its own projection of the table, with fresh column ids
        own = hot.select(*[F.col(c).alias(c) for c in hot.columns])
        return df.join(own, cond, "left").select(
            *df.columns, F.coalesce("_sq", F.lit(1)).alias("_sq"), F.coalesce("_si", F.lit(1)).alias("_si")
        )

    q = attach(q).select(
        "*",
        F.pmod(F.xxhash64("_qid"), F.col("_sq")).cast("int").alias("_sa"),
        F.explode(F.sequence(F.lit(0), F.col("_si") - 1)).alias("_sb"),
    ).drop("_sq", "_si")
    it = attach(it).select(
        "*",
        F.explode(F.sequence(F.lit(0), F.col("_sq") - 1)).alias("_sa"),
        F.pmod(F.xxhash64("_iid"), F.col("_si")).cast("int").alias("_sb"),
    ).drop("_sq", "_si")
    # fresh column ids per side: both sides may descend from one table
    return q.toDF(*q.columns), it.toDF(*it.columns)


def _round_cells(qc: DataFrame, ic: DataFrame, keys: list[str], r: float, s: _Spec) -> DataFrame:
    """One search round with cells cogrouped and scored by the NumPy kernel.

    A query copied into several cells gets a partial top k from each; the
    partial lists (at most k per cell) are merged with a window per query,
    and inner-radius counts are summed (each item sits in exactly one cell).
    Crowded cells are split by salts first (see `salt_cells`), so no group
    holds more than about `cell_rows` queries or items however skewed the
    vectors are.
    """
    extra = [c for c in s.exclude_on if c not in keys]
    q = qc.select(*keys, "_qid", (F.col("_k") + F.col("_kx")).cast("int").alias("_k"), "_qvec")
    it = ic.select(*keys, "_iid", "_ivec")
    schema = "_qid {}, _k int, _iid {}, _score double, _inner long".format(
        dict(qc.dtypes)["_qid"], dict(ic.dtypes)["_iid"]
    )
    q, it = salt_cells(q, it, keys, s.cell_rows)
    groups = [*keys, "_sa", "_sb"]
    part = q.groupBy(*groups).cogroup(it.groupBy(*groups)).applyInArrow(
        _cell_kernel(r, s.cos, s.exclude_self), schema
    )
    own = Window.partitionBy("_qid")
    cand = part.withColumn("_inner", F.sum("_inner").over(own))
    if s.excl is not None:
        meta = qc.select("_qid", "_k", "_kx", *extra).dropDuplicates(["_qid"])
        cand = cand.drop("_k").join(meta, "_qid").join(s.excl, [*s.exclude_on, "_iid"], "left_anti")
        # excluded items may sit inside the inner radius: count them all as excluded
        cand = cand.withColumn("_inner", F.col("_inner") - F.col("_kx"))
    order = F.round("_score", 9).desc() if s.cos else F.round("_score", 9).asc()
    ranked = cand.withColumn("_rank", F.row_number().over(own.orderBy(order, F.col("_iid"))))
    return ranked.filter(F.col("_rank") <= F.col("_k")).select("_qid", "_k", "_rank", "_iid", "_score", "_inner")


def _round(q: DataFrame, it: DataFrame, r: float, final: bool, s: _Spec) -> DataFrame:
    dim = s.dim
    if final:
        # exhaustive pass for the few queries still unfinished
        pairs = q.join(it, s.block) if s.block else q.crossJoin(it)
    else:
        w = 2.0 * r
        qc = q
        for j, d in enumerate(s.grid):
            lo = F.floor((F.col("_qu")[d] - r) / w)
            hi = F.floor((F.col("_qu")[d] + r) / w)
            qc = qc.withColumn(f"_c{j}", F.explode(F.sequence(lo, hi)))
        ic = it.select("*", *[F.floor(F.col("_iu")[d] / w).alias(f"_c{j}") for j, d in enumerate(s.grid)])
        keys = s.block + [f"_c{j}" for j in range(len(s.grid))]
        if s.vectorised:
            return _round_cells(qc, ic, keys, r, s)
        pairs = qc.join(ic, keys)
        if s.cos:
            # squared chord distance between unit vectors
            d2 = 2.0 - 2.0 * dot("_qu", "_iu", dim)
            keep = (F.col("_qn") > 0) & (F.col("_in") > 0)
        else:
            d2 = reduce(lambda a, b: a + b, [(F.col("_qu")[i] - F.col("_iu")[i]) ** 2 for i in range(dim)])
            keep = F.lit(True)
        pairs = pairs.withColumn("_d2", d2).filter(keep & (F.col("_d2") <= r * r + 1e-12))
    if s.exclude_self:
        pairs = pairs.filter(F.col("_qid") != F.col("_iid"))
    if s.excl is not None:
        pairs = pairs.join(s.excl, [*s.exclude_on, "_iid"], "left_anti")
    if s.cos:
        denom = F.col("_qn") * F.col("_in")
        score = F.when(denom == 0, F.lit(0.0)).otherwise(dot("_qvec", "_ivec", dim) / denom)
        order = F.round("_score", 9).desc()
    else:
        score = F.sqrt(reduce(lambda a, b: a + b, [(F.col("_qvec")[i] - F.col("_ivec")[i]) ** 2 for i in range(dim)]))
        order = F.round("_score", 9).asc()
    pairs = pairs.withColumn("_score", score)
    ranked = pairs.withColumn("_rank", F.row_number().over(Window.partitionBy("_qid").orderBy(order, F.col("_iid"))))
    top = ranked.filter(F.col("_rank") <= s.limit).select("_qid", "_k", "_rank", "_iid", "_score")
    if final:
        return top
    inner = (r - 1e-6) ** 2
    counts = pairs.filter(F.col("_d2") <= inner).groupBy("_qid").agg(F.count("*").alias("_inner"))
    return top.join(counts, "_qid", "left").fillna(0, subset=["_inner"])
