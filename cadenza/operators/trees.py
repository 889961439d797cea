"""Fitted binary trees as plain arrays, and what can be asked of them for every row of a table.

A fitted forest lies whole in the memory of the driver
and of every task that predicts with it. The arrays here hold the same nodes,
so they can be sent to tasks in the same way.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# tasks get this module with the job
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows explained at a time: their partial sums stay in the processor cache.
EXPLAINED_ROWS = 1000
#: Rows sent through the trees at a time: each tree is read once for all of them.
PREDICTED_ROWS = 10_000
#: Weight of a branch that no training row took, relative to its parent.
_NEVER_TAKEN = 1e-12


@dataclass(frozen=True)
class Trees:
    """Nodes of several trees, one tree after another.

    A row goes to `left` where x[feature] <= threshold and to `right`
    otherwise, missing values too. A leaf has left = -1 and predicts `value`.
    `rows` counts the training rows that reached each node.
    """

    root: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    rows: np.ndarray

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row (first axis) in each tree (second axis)."""
        found = np.empty((len(self.root), len(x)), dtype=np.int64)
        values, width = np.ascontiguousarray(x).ravel(), x.shape[1]
        # one tree at a time stays in the processor cache
        for root, leaf in zip(self.root, found):
            line, node = np.arange(len(x)), np.full(len(x), root)
            left = self.left.take(node)
            while len(line):
                inner = np.flatnonzero(left >= 0)
                if len(inner) < len(line):
                    leaf[line] = node
                    line, node, left = line.take(inner), node.take(inner), left.take(inner)
                low = values.take(line * width + self.feature.take(node)) <= self.threshold.take(node)
                node = np.where(low, left, self.right.take(node))
                left = self.left.take(node)
        return found.T

    def parents_last(self) -> np.ndarray:
        """Inner nodes, each after all nodes below it."""
        level, order = self.root, []
        while len(level):
            inner = level[self.left[level] >= 0]
            order.append(inner)
            level = np.concatenate([self.left[inner], self.right[inner]])
        return np.concatenate(order[::-1])


def with_row_counts(trees: Trees, rows: DataFrame, vector: str) -> Trees:
    """`trees` with the number of the given rows that reach each node; `vector` is their array of features."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(trees.left), dtype=np.int64)
        for x in row_blocks(batches):
            total += np.bincount(trees.leaves(x).ravel(), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["node", "n"])

    total = np.zeros(len(trees.left), dtype=np.int64)
    # one row per leaf of the model
    for node, n in rows.select(vector).mapInArrow(count, "node long, n long").groupBy("node").agg(F.sum("n")).collect():
        total[node] = n
    for node in trees.parents_last():
        total[node] = total[trees.left[node]] + total[trees.right[node]]
    return replace(trees, rows=total)


def row_blocks(batches: Iterator[pa.RecordBatch], column: int = 0, most: int = EXPLAINED_ROWS) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, len(batch), most):
            part = batch.column(column).slice(start, most)
            yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def mean_prediction(trees: Trees) -> float:
    """The mean over the counted rows of the mean of all trees."""
    leaf = trees.left < 0
    return float((trees.value * trees.rows)[leaf].sum() / max(1, trees.rows[trees.root].sum()))


def path_features(trees: Trees, root: int) -> int:
    """The most different features that one path from `root` to a leaf asks for."""
    most, stack = 0, [(root, frozenset())]
    while stack:
        node, seen = stack.pop()
        if trees.left[node] < 0:
            most = max(most, len(seen))
        else:
            seen |= {trees.feature[node]}
            stack += [(trees.left[node], seen), (trees.right[node], seen)]
    return most


def shapley_values(trees: Trees, width: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives each feature's Shapley value in the mean of all trees, for each row of a block.

    The value of a set of features is the prediction when a row takes its own
    way at nodes that ask for them, and both ways elsewhere, weighted by the
    training rows. For one leaf, that is a product of one factor per feature
    on its path. The Shapley weights are the integral of t^s (1-t)^(d-1-s)
    over [0, 1], so the mean over all sets is the integral of a polynomial in
    t; a Gauss rule with half as many points as features on a path is exact.
    At each point one walk through the tree, down with the product and up
    with the sum over leaves, serves all features and rows.
    """
    left, right, feature, threshold, value, rows = (a.tolist() for a in (trees.left, trees.right, trees.feature, trees.threshold, trees.value, trees.rows))
    rules = {}
    for root in trees.root.tolist():
        points, weights = np.polynomial.legendre.leggauss(max(1, (path_features(trees, root) + 1) // 2))
        rules[root] = ((points + 1) / 2, weights / 2)

    def states(share: float, t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Factor, and change with the feature relative to it, for rows that left the path and rows still on it."""
        on = np.array([[0.0], [1.0]])
        factor = t * on + (1 - t) * share
        return factor, (on - share) / factor

    def explain(x: np.ndarray) -> np.ndarray:
        out = np.zeros((width, len(x)))
        everywhere = np.ones(len(x), dtype=np.int64)

        def walk(node: int, product: np.ndarray, seen: dict[int, tuple[np.ndarray, float]], t: np.ndarray, weights: np.ndarray) -> np.ndarray:
            if left[node] < 0:
                return product * value[node]
            f = int(feature[node])
            before = seen.get(f)
            on, share = before or (everywhere, 1.0)
            factor, change = states(share, t)
            low = x[:, f] <= threshold[node]
            total = 0.0
            for child, taken in ((left[node], low), (right[node], ~low)):
                now = on & taken
                part = share * max(rows[child] / max(1, rows[node]), _NEVER_TAKEN)
                new_factor, new_change = states(part, t)
                # rows that left the path earlier, that leave it here, that stay on it
                old, new, case = [0, 1, 1], [0, 0, 1], on + now
                seen[f] = (now, part)
                below = walk(child, product * (new_factor[new] / factor[old])[case], seen, t, weights)
                out[f] += np.einsum("nq,nq->n", ((new_change[new] - change[old]) * weights)[case], below)
                total = total + below
            if before:
                seen[f] = before
            else:
                del seen[f]
            return total

        for root, (t, weights) in rules.items():
            walk(root, np.ones((len(x), len(t))), {}, t, weights)
        return out.T / len(rules)

    return explain


def with_scores(df: DataFrame, kept: list[Column], vector: str, make: Callable[[], Callable[[np.ndarray], np.ndarray]], most: int = EXPLAINED_ROWS) -> DataFrame:
    """The `kept` columns of every row and `scores`, an array computed from its `vector` of features.

    `make` runs once per task and gives the function from a block of vectors,
    `most` of them at a time, to one row of scores each.
    """
    schema = df.select(*kept).schema
    names = [f"k{i}" for i in range(len(kept))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = make()
        for batch in batches:
            if len(batch):
                values = np.concatenate([score(x) for x in row_blocks(iter([batch]), len(names), most)])
                found = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], names=[*names, "scores"])

    types = ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, schema.fields))
    found = df.select(*[c.alias(n) for c, n in zip(kept, names)], vector).mapInArrow(run, f"{types}, scores array<double>")
    return found.toDF(*schema.names, "scores")


def explain_rows(df: DataFrame, kept: list[Column], vector: str, trees: Trees, features: list[str]) -> DataFrame:
    """The `kept` columns of every row, once per feature with its `contribution` to the mean of all trees."""
    found = with_scores(df, kept, vector, lambda: shapley_values(trees, len(features)))
    pairs = F.arrays_zip(F.array(*[F.lit(f) for f in features]).alias("feature"), F.col("scores").alias("contribution"))
    return found.withColumn("p", F.explode(pairs)).select(*found.columns[:-1], "p.feature", "p.contribution")
