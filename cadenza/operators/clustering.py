"""Clustering operators: exact silhouette, Davies-Bouldin and connected components.

The silhouette compares every point with every other point by definition.
Points are packed into blocks, one row each. A task holds one block and the
others stream past it, so no pair of points becomes a row, nothing is
shuffled but the points themselves, and memory is bounded by the block size.
Points with the same labels lie side by side in a block: their distances are
summed once for all labellings.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import attach_row, cut_lineage

# Python workers receive these functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Points in a block, at most and - in small tables - at least.
BLOCK, LEAST_BLOCK = 4096, 256
#: Sums that a task keeps, at most: points of its block times labels.
SUMS = 1 << 23
#: Points of a block compared at a time: their distances stay in the processor cache.
CHUNK = 128
#: Pairs of blocks handed to Python at a time, and blocks buffered before Spark may spill them.
PAIRS, BUFFERED = 8, 16


@contextmanager
def _settings(spark: SparkSession, values: dict[str, int]) -> Iterator[None]:
    """Session settings for the jobs that run inside."""
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _add_distances(sums: np.ndarray, a: np.ndarray, b: np.ndarray, codes: np.ndarray, same: bool) -> None:
    """Add to `sums` (label, point of a) the distances from each point of `a` to the points of `b` with that label."""
    starts = np.flatnonzero(np.concatenate([[True], (codes[1:] != codes[:-1]).any(axis=1)]))
    member = np.zeros((len(sums), len(starts)))
    group, place = np.nonzero(codes[starts] >= 0)
    member[codes[starts][group, place], group] = 1
    left = np.column_stack([-2 * a, (a * a).sum(axis=1), np.ones(len(a))])
    right = np.column_stack([b, np.ones(len(b)), (b * b).sum(axis=1)])
    for at in range(0, len(a), CHUNK):
        d = right @ left[at : at + CHUNK].T
        if same:
            d[np.arange(at, at + d.shape[1]), np.arange(d.shape[1])] = 0
        np.sqrt(np.maximum(d, 0, out=d), out=d)
        parts = np.stack([d[s:e].sum(axis=0) for s, e in zip(starts, [*starts[1:], len(b)])])
        sums[:, at : at + CHUNK] += member @ parts


def _scores(sums: np.ndarray, counts: np.ndarray, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The silhouette of each point (first axis) in each labelling (second axis); NaN without a label."""
    out = np.full(codes.shape, np.nan)
    for i, (lo, hi) in enumerate(zip(first[:-1], first[1:])):
        at = np.flatnonzero(codes[:, i] >= 0)
        if not len(at):
            continue
        own = codes[at, i]
        means = sums[lo:hi, at] / counts[lo:hi, None]
        means[own - lo, np.arange(len(at))] = np.inf
        a, b = sums[own, at] / np.maximum(counts[own] - 1, 1), means.min(axis=0)
        most = np.maximum(a, b)
        scored = (counts[own] > 1) & (hi - lo > 1) & (most > 0)
        out[at, i] = np.where(scored, (b - a) / np.where(scored, most, 1), 0)
    return out


def silhouettes(df: DataFrame, id_col: str, vec: str, labellings: list[str], block: int = BLOCK) -> DataFrame:
    """Per-point silhouette (plain Euclidean distance) for several label columns at once.

    Returns (id, labelling, s). A point whose own label has one member gets
    0, as does a labelling with a single label; a null label gives null.
    """
    spark = df.sparkSession
    names = [f"l{i}" for i in range(len(labellings))]
    pts = cut_lineage(df.select(F.col(id_col).alias("id"), F.col(vec).alias("v"), *[F.col(c).cast("string").alias(n) for c, n in zip(labellings, names)]))
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(n).alias("label")) for i, n in enumerate(names)])).alias("x")
    # one row per label
    found = sorted(pts.select(each).select("x.*").filter("label is not null").groupBy("i", "label").count().collect())
    labels = [pa.array([label for j, label, _ in found if j == i], pa.string()) for i in range(len(names))]
    first, counts = np.cumsum([0, *map(len, labels)]), np.array([n for *_, n in found], dtype=np.float64)
    rows = pts.count()
    size = min(block, max(LEAST_BLOCK, rows // (4 * spark.sparkContext.defaultParallelism)), max(1, SUMS // max(1, len(found))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [pc.add(pc.index_in(c, value_set=known), int(lo)).fill_null(-1) for c, known, lo in zip(batch.columns[2:], labels, first)]
            codes = np.stack([c.to_numpy(zero_copy_only=False) for c in codes], axis=1).astype(np.int32)
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_arrays([one(batch.column(0)), one(pa.array(x)), one(pa.array(codes.ravel()))], names=["ids", "x", "codes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = ids = sums = a = own = None

        def result() -> pa.RecordBatch:
            s = _scores(sums, counts, own, first)
            which = np.tile(np.arange(s.shape[1]), len(s))
            repeated = ids.take(pa.array(np.repeat(np.arange(len(s)), s.shape[1])))
            return pa.RecordBatch.from_arrays([repeated, pa.array(labellings, pa.string()).take(pa.array(which)), pa.array(s.ravel(), from_pandas=True)], names=["id", "labelling", "s"])

        for batch in batches:
            for i in range(len(batch)):
                now, x, codes, y, others = (c[i].values for c in batch.columns[:5])
                block_number, other_number = (c[i].as_py() for c in batch.columns[5:])
                if block_number != number:
                    if number is not None:
                        yield result()
                    number, ids, a, own = block_number, now, x.to_numpy().reshape(len(now), -1), codes.to_numpy().reshape(len(now), -1)
                    sums = np.zeros((len(counts), len(a)))
                y, others = y.to_numpy().reshape(-1, a.shape[1]), others.to_numpy().reshape(-1, len(labellings))
                _add_distances(sums, a, y, others, other_number == number)
        if number is not None:
            yield result()

    near = pts.repartitionByRange(max(1, -(-rows // size)), *names[::-1], "id").sortWithinPartitions(*names[::-1], "id")
    with _settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": size}):
        packed = near.mapInArrow(pack, "ids array<string>, x array<double>, codes array<int>")
        blocks = cut_lineage(packed.withColumn("number", F.monotonically_increasing_id()))
    # every task streams all blocks past its own ones
    others = blocks.select(F.col("x").alias("y"), F.col("codes").alias("other_codes"), F.col("number").alias("other_number")).coalesce(1)
    with _settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": PAIRS, "spark.sql.cartesianProductExec.buffer.in.memory.threshold": BUFFERED}):
        pairs = blocks.hint("shuffle_replicate_nl").crossJoin(others).select("ids", "x", "codes", "y", "other_codes", "number", "other_number")
        found = cut_lineage(pairs.mapInArrow(compare, "id string, labelling string, s double"))
    return found.withColumnRenamed("id", id_col)


def centroid_table(df: DataFrame, label: str, vec: str = "features", dim: int = 9, by: list[str] | None = None) -> DataFrame:
    return df.filter(F.col(label).isNotNull()).groupBy(*(by or []), label).agg(
        F.count("*").alias("size"), F.array(*[F.avg(F.col(vec)[i]) for i in range(dim)]).alias("centroid")
    )


def davies_bouldin_index(df: DataFrame, label: str, vec: str = "features", dim: int = 9, by: list[str] | None = None) -> DataFrame:
    """Scatter and worst ratio per label, and the index; null ratios with a single label.

    Rows that differ in the columns `by` belong to different labellings, each with its own index.
    """
    def dist(a, b):
        return F.sqrt(sum((a[i] - b[i]) * (a[i] - b[i]) for i in range(dim)))

    by = by or []
    keys = [*by, label]
    cents = centroid_table(df, label, vec, dim, by)
    scat = df.filter(F.col(label).isNotNull()).join(cents.select(*keys, "centroid"), keys).groupBy(*keys).agg(
        F.avg(dist(F.col(vec), F.col("centroid"))).alias("scatter")
    )
    lab = cents.join(scat, keys).select(*keys, "centroid", "scatter")
    a, b = lab.alias("a"), lab.alias("b")
    dij = dist(F.col("a.centroid"), F.col("b.centroid"))
    other = F.col(f"a.{label}") != F.col(f"b.{label}")
    for c in by:
        other &= F.col(f"a.{c}") == F.col(f"b.{c}")
    # labels x labels: a table the size of the label set
    pairs = a.join(b, other).select(
        *[F.col(f"a.{c}").alias(c) for c in keys], F.when(dij > 0, (F.col("a.scatter") + F.col("b.scatter")) / dij).alias("ratio")
    )
    out = lab.join(pairs.groupBy(*keys).agg(F.max("ratio").alias("worst_ratio")), keys, "left")
    mean = F.avg("worst_ratio").alias("davies_bouldin")
    found = out.join(out.groupBy(*by).agg(mean), by) if by else attach_row(out, out.agg(mean))
    return found.select(*keys, "scatter", "worst_ratio", "davies_bouldin")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest vertex id of each vertex's component, by repeated min-label propagation.

    `vertices` has `id`; `edges` has `src`, `dst` (both directions). Each round
    is checkpointed, and rounds go on until no label changes.
    """
    labels = cut_lineage(vertices.select("id", F.col("id").alias("comp")))
    while True:
        nbr = edges.join(labels.withColumnRenamed("id", "src"), "src").groupBy("dst").agg(F.min("comp").alias("_m"))
        new = labels.join(nbr.withColumnRenamed("dst", "id"), "id", "left").select(
            "id", F.least(F.col("comp"), F.coalesce(F.col("_m"), F.col("comp"))).alias("comp")
        )
        new = cut_lineage(new)
        changed = new.join(labels.withColumnRenamed("comp", "_old"), "id").filter(F.col("comp") != F.col("_old"))
        labels = new
        if changed.isEmpty():
            return labels
