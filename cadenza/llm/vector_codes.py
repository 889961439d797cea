"""Short codes for vectors: product quantisation with codebooks from an exact, pruned Lloyd iteration.

Vectors are scaled to integers and cut into parts. Each part position has a
codebook; a vector's code lists the nearest entry for each of its parts.

The iteration works on two trees at once. Blocks of parts are sorted into a
balanced tree of bounding boxes once and saved. In every round the 16 or so
entries of a codebook form a tree as well, and both are walked down together:
an entry box goes as soon as it is farther from a part box than some other
entry surely is. A part box that is left with one entry is assigned whole, by
its cached sum. Only leaves with several entries left compare single parts.
All of this is integer arithmetic, so the result does not depend on how rows
are dealt to tasks. Between rounds only sums per entry travel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.frames import append_columns, save_step, small_batches, table
from cadenza.session import broadcast_if_small

#: Vectors in one saved tree, and parts in one of its leaves.
BLOCK_ROWS, LEAF = 8192, 16
#: Scaled components beyond this size count as this, so that squared distances fit in 64 bits.
LARGEST = 1 << 24
_FAR = np.iinfo(np.int64).max


class BoxTree:
    """A balanced tree over rows of integers that are already in tree order."""

    def __init__(self, points: np.ndarray, depth: int):
        self.points, self.depth = points.astype(np.int64), depth
        self.edges = [len(points) * np.arange(2**level + 1) // 2**level for level in range(depth + 1)]
        starts = self.edges[-1][:-1]
        self.low, self.high, self.sums = ([f.reduceat(self.points, starts)] for f in (np.minimum, np.maximum, np.add))
        for _ in range(depth):
            for boxes, merge in ((self.low, np.minimum), (self.high, np.maximum), (self.sums, np.add)):
                boxes.insert(0, merge(boxes[0][::2], boxes[0][1::2]))


def tree_depth(rows: int, leaf: int) -> int:
    """Levels below the root at which leaves have `leaf` to twice as many rows."""
    return max(0, (rows // leaf).bit_length() - 1)


def tree_order(points: np.ndarray, depth: int) -> np.ndarray:
    """The order of rows in a tree that halves every box along its longest side."""
    n, order = len(points), np.arange(len(points))
    for level in range(depth):
        edges = n * np.arange(2**level + 1) // 2**level
        rows = points[order]
        axis = (np.maximum.reduceat(rows, edges[:-1]) - np.minimum.reduceat(rows, edges[:-1])).argmax(axis=1)
        node = np.repeat(np.arange(2**level), np.diff(edges))
        order = order[np.lexsort((rows[np.arange(n), axis[node]], node))]
    return order


def assign(tree: BoxTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each part (ties: the lower one), and the sum and number of parts of each entry."""
    # leaves of the entry tree hold one entry each; some entries come twice to fill it
    size = len(entries)
    depth = (size - 1).bit_length()
    filled = np.arange(2**depth) * size // 2**depth
    entry = filled[tree_order(entries[filled], depth)]
    book = BoxTree(entries[entry], depth)
    nearest = np.zeros(len(tree.points), dtype=np.int64)
    total, count = np.zeros((size, tree.points.shape[1]), dtype=np.int64), np.zeros(size, dtype=np.int64)
    node, other, level, deep = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64), 0, 0
    while True:
        above, below = tree.low[level][node] - book.high[deep][other], book.low[deep][other] - tree.high[level][node]
        least = (np.maximum(0, np.maximum(above, below)) ** 2).sum(axis=1)
        most = (np.minimum(above, below) ** 2).sum(axis=1)
        bound = np.full(2**level, _FAR)
        np.minimum.at(bound, node, most)
        stays = least <= bound[node]
        node, other = node[stays], other[stays]
        if deep == depth:
            alone = np.bincount(node, minlength=2**level)[node] == 1
            whole, chosen = node[alone], entry[other[alone]]
            begin, sizes = tree.edges[level][whole], np.diff(tree.edges[level])[whole]
            nearest[_ranges(begin, sizes)] = np.repeat(chosen, sizes)
            np.add.at(total, chosen, tree.sums[level][whole])
            np.add.at(count, chosen, sizes)
            node, other = node[~alone], other[~alone]
            if level == tree.depth or not len(node):
                break
        if deep < depth:
            node, other, deep = np.repeat(node, 2), np.repeat(2 * other, 2) + np.tile([0, 1], len(other)), deep + 1
        if level < tree.depth:
            node, other, level = np.repeat(2 * node, 2) + np.tile([0, 1], len(node)), np.repeat(other, 2), level + 1
    sizes = np.diff(tree.edges[level])[node]
    rows, candidate = _ranges(tree.edges[level][node], sizes), np.repeat(entry[other], sizes)
    distance = np.full((len(tree.points), size), _FAR)
    distance[rows, candidate] = ((tree.points[rows] - entries[candidate]) ** 2).sum(axis=1)
    rows = np.unique(rows)
    nearest[rows] = distance[rows].argmin(axis=1)
    np.add.at(total, nearest[rows], tree.points[rows])
    return nearest, total, count + np.bincount(nearest[rows], minlength=size)


def _ranges(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """begin[0], begin[0] + 1, ... for `sizes[0]` numbers, then the same for the others."""
    return np.arange(sizes.sum()) + np.repeat(begin - (np.cumsum(sizes) - sizes), sizes)


def _scaled(vectors: pa.Array, scale: int) -> np.ndarray:
    """Whole numbers below the scaled components, one row per vector; all vectors are of one length."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * scale), -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), -1)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is there and has finite components only."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col(column).isNotNull() & (F.size(column) > 0) & finite)


def fit_codebooks(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> list[np.ndarray]:
    """One array of entries (rows of integers) for each part position, learned from all usable vectors.

    Codebooks start as the parts of the vectors with the smallest ids (null ids
    last, ties by vector). Each round moves an entry to the componentwise mean
    of its parts, rounded down; an entry without parts stays. With fewer
    vectors than `entries` the codebooks are shorter, without any they are
    empty. The first vector sets the length; vectors of another length are
    left out.
    """
    spark = vectors.sparkSession
    known = usable(vectors, column).select(F.col(id_column).alias("id"), F.col(column).alias("v"))
    first = known.orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).collect()
    first = [r["v"] for r in first if len(r["v"]) == len(first[0]["v"])]
    if not first:
        return []
    start = _scaled(pa.array(first), scale)
    width = start.shape[1]
    parts = min(parts, width)
    edges = [width * i // parts for i in range(parts + 1)]
    books = [start[:, a:b] for a, b in zip(edges, edges[1:])]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in chain(batches, [None]):
            if batch is not None and len(batch):
                held.append(_scaled(batch.column(0), scale).astype(np.int32))
            if held and (batch is None or sum(map(len, held)) >= BLOCK_ROWS):
                rows, held = np.concatenate(held), []
                cut = [rows[:, a:b] for a, b in zip(edges, edges[1:])]
                packed = [p[tree_order(p, tree_depth(len(p), LEAF))].tobytes() for p in cut]
                yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(packed, pa.binary())], names=["part", "points"])

    small_batches(spark)
    trees = save_step(known.filter(F.size("v") == width).select("v").mapInArrow(blocks, "part int, points binary"), "part-trees")
    for _ in range(rounds):
        books = _moved(trees, books)
    return books


def _moved(trees: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round. Each task sends one sum per entry and component."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = [np.zeros_like(b) for b in books], [np.zeros(len(b), dtype=np.int64) for b in books]
        for batch in batches:
            for part, points in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = np.frombuffer(points.as_buffer(), dtype=np.int32).reshape(-1, books[part].shape[1])
                _, t, c = assign(BoxTree(rows, tree_depth(len(rows), LEAF)), books[part])
                total[part] += t
                count[part] += c
        for part, (t, c) in enumerate(zip(total, count)):
            entry, place = np.indices(t.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(t.size, part)), pa.array(entry), pa.array(place), pa.array(t.ravel()), pa.array(c[entry])], names=["part", "entry", "place", "total", "n"])

    found = trees.mapInArrow(sums, "part long, entry long, place long, total long, n long").groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    moved = [b.copy() for b in books]
    for r in found.filter("n > 0").collect():
        moved[r["part"]][r["entry"], r["place"]] = r["total"] // r["n"]
    return moved


def encode_vectors(vectors: DataFrame, books: list[np.ndarray], column: str = "embedding", scale: int = 4096) -> DataFrame:
    """The usable rows of `vectors` with `code` and `error`; all other columns stay.

    `code` has the number of the nearest entry for each part, two hexadecimal
    digits each; ties go to the lower number. `error` is the squared distance
    between the scaled vector and its entries. Rows are encoded one by one, so
    repeated rows stay.
    """
    width = sum(b.shape[1] for b in books)
    edges = np.cumsum([0, *(b.shape[1] for b in books)])

    def make():
        def batch(column: pa.Array) -> list[pa.Array]:
            rows = _scaled(column, scale) if len(column) else np.zeros((0, width), dtype=np.int64)
            codes, error = np.zeros((len(rows), len(books)), dtype=np.uint8), np.zeros(len(rows), dtype=np.int64)
            for i, book in enumerate(books if len(rows) else []):
                part = rows[:, edges[i] : edges[i + 1]]
                depth = tree_depth(len(part), LEAF)
                order = tree_order(part, depth)
                codes[order, i] = assign(BoxTree(part[order], depth), book)[0]
                error += ((part - book[codes[:, i]]) ** 2).sum(axis=1)
            return [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)]

        return batch

    found = append_columns(usable(vectors, column).filter(F.size(column) == width), [F.col(column)], make, [("code", T.BinaryType()), ("error", T.LongType())])
    return found.withColumn("code", F.lower(F.hex("code")))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all vectors of the `embeddings` table: vec_id, code, error, label_error, codebooks_sha256.

    `label_error` is the error of all vectors with the same label; null labels
    count as one. `codebooks_sha256` identifies the codebooks.
    """
    vectors = table(spark, tables_dir, "embeddings")
    books = fit_codebooks(vectors)
    coded = save_step(encode_vectors(vectors, books).select("vec_id", "label", "code", "error"), "vector-codes")
    totals = broadcast_if_small(coded.groupBy(F.col("label").alias("l")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("l"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
