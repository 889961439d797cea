"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks.

A first permutation sends each word shingle to a slot of a circle; a second one,
read from that slot on, gives all signature coordinates at once: coordinate k is
the smallest value k steps after any of the document's slots. Bands of the
signature are bucket keys.

Documents that share a bucket meet at its hub, the member with the most company
over all its buckets. Two documents in one bucket share its hub, so each hub's
neighbourhood is compared on full shingle sets, in blocks, inside the tasks.
Only the edges of a spanning forest leave a task, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.frames import save_step, small_batches, table
from cadenza.llm.words import hash_words, mix, rolling
from cadenza.operators.clustering import connected_components
from cadenza.session import broadcast_if_small

SLOTS = 1 << 20
#: Documents on one side of a comparison. Larger neighbourhoods are compared block by block.
BLOCK = 1024
_COLUMNS = 4096


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct `width`-word shingles of each text as sorted 64-bit hashes.

    Words are lower-cased (A-Z). A text of fewer words is one shingle; a text
    without words has none.
    """
    words, first = hash_words(texts, lower=True)
    runs = rolling(words, width)
    for at, to in zip(first[:-1], first[1:]):
        if to - at >= width:
            yield np.unique(runs[at : to - width + 1])
        elif to > at:
            short = words[at:to]
            yield mix(np.array([rolling(short, len(short))[0] + np.uint64(len(short))], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)


def _circle(coordinates: int, seed: int = 7) -> np.ndarray:
    """The second permutation, long enough to read `coordinates` values from any slot."""
    values = np.random.default_rng(seed).permutation(SLOTS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([values, values[:coordinates]]), coordinates)


def signature(shingles: np.ndarray, circle: np.ndarray) -> np.ndarray:
    slots = (mix(shingles) & np.uint64(SLOTS - 1)).astype(np.int64)
    out = np.full(circle.shape[1], np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(slots), 4096):
        np.minimum(out, circle[slots[at : at + 4096]].min(axis=0), out=out)
    return out


def row_key(doc_id: str, text: str) -> Column:
    """The id, or for rows without one a large number made from the text, which loses to any real id."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(1 << 62) + F.pmod(F.xxhash64(text), F.lit(1 << 61)))


def signatures(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """id, n (shingles), a and b (two checksums of the set) and the band keys of each row."""
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        circle = _circle(bands * rows)
        number = np.arange(bands, dtype=np.uint64)
        for batch in batches:
            counts, checks, keys = [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                counts.append(len(shingles))
                checks.append((np.sum(mix(shingles), dtype=np.uint64), np.sum(mix(~shingles), dtype=np.uint64)))
                if len(shingles):
                    part = signature(shingles, circle).reshape(bands, rows).astype(np.uint64)
                    key = number
                    for k in range(rows):
                        key = mix(key + part[:, k])
                    keys.append(key.view(np.int64))
                else:
                    keys.append(np.zeros(0, np.int64))
            sums = np.array(checks, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*keys, np.zeros(0, np.int64)])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]), lists], names=["id", "n", "a", "b", "bands"])

    return docs.select(row_key("doc_id", "text").alias("id"), "text").mapInArrow(run, "id long, n long, a long, b long, bands array<long>")


def hub_members(reps: DataFrame) -> DataFrame:
    """Distinct (hub, id) over all buckets with at least two documents, from (id, bands)."""
    entries = reps.select("id", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    entries = save_step(entries.join(shared, "bucket"), "buckets")
    company = entries.groupBy("id").agg(F.sum("size").alias("company"))
    hubs = entries.select("id", "bucket").join(company, "id").groupBy("bucket").agg(F.max(F.struct("company", (-F.col("id")).alias("id"))).alias("h"))
    return entries.select("id", "bucket").join(hubs.select("bucket", (-F.col("h.id")).alias("hub")), "bucket").select("hub", "id").distinct()


def _links(sets: list[np.ndarray], split: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (one before `split`, one at or after it; all pairs if it is 0) that reach the threshold."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    fresh = np.concatenate([[True], flat[1:] != flat[:-1]])
    column = np.cumsum(fresh) - 1
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], column[common]
    column = np.unique(column, return_inverse=True)[1]
    rows, columns = (slice(None), slice(None)) if not split else (slice(0, split), slice(split, None))
    shared = np.zeros((len(sets),) * 2 if not split else (split, len(sets) - split), dtype=np.float64)
    for at in range(0, int(column.max(initial=-1)) + 1, _COLUMNS):
        part = slice(*np.searchsorted(column, [at, at + _COLUMNS]))
        block = np.zeros((len(sets), min(_COLUMNS, int(column[-1]) + 1 - at)), dtype=np.float32)
        block[owner[part], column[part] - at] = 1
        shared += block[rows] @ block[columns].T
    union = sizes[rows, None] + sizes[None, columns] - shared
    left, right = np.nonzero(100 * shared >= percent * union)
    return left, right + split


def _forest(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Edges from the smallest id of each linked group to its other ids."""
    parent = np.arange(len(ids))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for x, y in zip(left.tolist(), right.tolist()):
        x, y = root(x), root(y)
        if x != y:
            small, large = (x, y) if ids[x] < ids[y] else (y, x)
            parent[large] = small
    return [(int(ids[root(i)]), int(ids[i])) for i in range(len(ids)) if root(i) != i]


def verified_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges (src, dst) of a spanning forest of the exact links inside each hub's neighbourhood.

    `members` has (hub, id), `sets` has (id, shingles). A large neighbourhood is
    hashed into blocks, and every two blocks meet in one task.
    """
    sizes = members.groupBy("hub").agg(F.count("*").alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = members.join(sizes, "hub").select("hub", "id", blocks.alias("k"), F.pmod(F.xxhash64("id"), blocks).cast("int").alias("own"))
    meet = F.transform(F.sequence(F.lit(0), F.col("k") - 1), lambda o: F.struct(F.least("own", o).alias("i"), F.greatest("own", o).alias("j")))
    rows = placed.select("hub", "id", "own", F.explode(meet).alias("m")).select("hub", "id", "own", "m.i", "m.j").join(sets, "id")

    def compare(group: pa.Table) -> pa.Table:
        own = group.column("own").to_numpy()
        i, j = group.column("i")[0].as_py(), group.column("j")[0].as_py()
        order = np.argsort(own, kind="stable")
        found = group.column("shingles").combine_chunks()
        flat, offsets = found.values.to_numpy(), found.offsets.to_numpy()
        shingles = [flat[offsets[x] : offsets[x + 1]] for x in order]
        ids = group.column("id").to_numpy()[order]
        edges = []
        split = int(np.sum(own == i)) if i != j else 0
        if i == j or 0 < split < len(ids):
            edges = _forest(ids, *_links(shingles, split, percent))
        return pa.table({"src": pa.array([e[0] for e in edges], pa.int64()), "dst": pa.array([e[1] for e in edges], pa.int64())})

    return rows.groupBy("hub", "i", "j").applyInArrow(compare, "src long, dst long")


def find_near_copies(docs: DataFrame, width: int = 5, percent: int = 80, bands: int = 32, rows: int = 5) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when their sets of `width`-word shingles have a Jaccard
    similarity of at least `percent` / 100; components follow the links, and the
    smallest id of a component is kept. With 32 bands of 5 coordinates a pair at
    0.8 is missed with a chance of 3 in a million. Null, empty and blank texts
    are linked with nothing. Rows that share an id count as one document.
    """
    small_batches(docs.sparkSession)
    signed = save_step(signatures(docs, width, bands, rows), "signatures")
    filled = signed.filter("n > 0")
    same = filled.groupBy("n", "a", "b").agg(F.min("id").alias("rep"))
    # one document for each distinct set, which carries its links
    reps = filled.join(same.select(F.col("rep").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id", "n", "a", "b"])
    members = save_step(hub_members(reps.select("id", "bands")), "hubs")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column(1), width))
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in found])]).astype(np.int32)
            flat = np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(flat))], names=["id", "shingles"])

    # the ids grow with the corpus, so they are never broadcast
    near = members.select("id").distinct().hint("merge")
    wanted = docs.select(row_key("doc_id", "text").alias("id"), "text").join(near, "id", "left_semi")
    full = save_step(wanted.mapInArrow(sets, "id long, shingles array<long>"), "shingles")
    edges = save_step(verified_links(members, full, percent), "links")
    copies = filled.join(same, ["n", "a", "b"]).filter("id != rep").select(F.col("rep").alias("src"), F.col("id").alias("dst"))
    # a copy hangs on its representative; only linked representatives need rounds
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    linked = connected_components(both.select(F.col("src").alias("id")).distinct(), both)
    rep_of = copies.select(F.col("dst").alias("id"), F.col("src").alias("rep")).distinct()
    named = signed.select("id", "n").join(rep_of, "id", "left").withColumn("rep", F.coalesce("rep", "id"))
    comp = named.join(linked.select(F.col("id").alias("rep"), "comp"), "rep", "left").withColumn("component_id", F.coalesce("comp", "rep"))
    real = F.when(F.col("id") < (1 << 62), F.col("id"))
    return comp.select(real.alias("doc_id"), F.col("n").alias("n_shingles"), "component_id", (F.col("id") == F.col("component_id")).alias("kept"), F.col("id").alias("row_key"))


def _own_ids(docs: DataFrame) -> DataFrame:
    """row (all columns), doc_id and text, with an id for one text only.

    Of different texts that share an id, the one with the smallest hash keeps
    it. The others get none and are known by their text.
    """
    code = F.xxhash64("text")
    ids = docs.groupBy("doc_id").agg(F.min(code).alias("least"), F.max(code).alias("most")).filter("doc_id IS NOT NULL AND least < most")
    shared = broadcast_if_small(save_step(ids.select(F.col("doc_id").alias("shared"), "least"), "shared-ids"))
    packed = docs.select(F.struct("*").alias("row"), "doc_id", "text").join(shared, F.col("doc_id") == F.col("shared"), "left")
    return packed.select("row", F.when(F.col("shared").isNull() | (code == F.col("least")), F.col("doc_id")).alias("doc_id"), "text")


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one document of each group of near copies, that of the smallest id; all columns stay.

    Texts without words all stay. Rows that share an id but not a text are
    separate documents; of rows that share both, one stays.
    """
    own = _own_ids(docs)
    keep = find_near_copies(own.select("doc_id", "text"), width, percent).filter("kept").select(F.col("row_key").alias("k")).distinct()
    packed = own.select("row", row_key("doc_id", "text").alias("id"))
    return packed.join(keep, F.col("id") == F.col("k"), "left_semi").dropDuplicates(["id"]).select("row.*")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents: three-word shingles, similarity 0.85 or more."""
    return find_near_copies(table(spark, tables_dir, "documents"), width=3, percent=85).drop("row_key")
