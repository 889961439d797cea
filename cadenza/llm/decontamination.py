"""Benchmark passages in training documents, found in a latent semantic space.

A randomised SVD of the benchmark's TF-IDF passages, computed with Spark as
subspace iteration, gives a small space. Every passage of every document is
projected into it, and passages with enough cosine similarity to a benchmark
passage are candidates. The space keeps less of each passage as the benchmark
grows, so an index of the benchmark's rarest words adds every passage that holds
enough of them to count. A candidate counts when a large part of the benchmark
passage's words follows in the same order, or a smaller part together with the
passage's ending, which holds the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.frames import append_columns, save_step, small_batches, table
from cadenza.llm.words import hash_words

FEATURES = 1 << 14
#: Words in half a passage; passages overlap by one half.
HALF = 32
#: Bits of a word's hash that the index of rare words tells apart.
INDEX_BITS = 20
#: Rare words that a text must share with a benchmark passage to be compared with it.
RARE_WORDS = 4
PUNCTUATION = b".,;:!?\"()[]{}|*%$#&"
LEAKS = "array<struct<item_id:bigint,cosine:double,share:double,answer:boolean>>"


@dataclass(frozen=True)
class Rules:
    """What counts as a leak. `share` is the part of a benchmark passage's words found in order.

    `cosine` only chooses what to compare; passages below it are found by their words.
    """

    cosine: float = 0.2
    share: float = 0.8
    share_with_answer: float = 0.6
    answer_words: int = 3


def _features(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(50)).astype(np.int64)


def feature_weights(docs: DataFrame) -> np.ndarray:
    """Inverse passage frequency of each hashed feature, from all words of all documents.

    A word in every passage weighs close to nothing, so passages do not resemble
    each other by their most common words.
    """
    small_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_features(hash_words(batch.column(0), strip=PUNCTUATION)[0]), minlength=FEATURES)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["feature", "n"])

    rows = docs.select(F.lower("text").alias("text")).mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(FEATURES)
    counts[rows.column("feature").to_numpy()] = rows.column("n").to_numpy()
    return np.log1p(counts.sum() / (2 * HALF) / np.maximum(counts, 1)).astype(np.float32)


def benchmark_passages(benchmark: DataFrame) -> DataFrame:
    """Benchmark texts cut into passages of at most two halves: item_id, words (hashes). Empty texts have none."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = hash_words(batch.column(1), strip=PUNCTUATION)
            out = []
            for item, at, to in zip(batch.column(0).to_pylist(), first[:-1], first[1:]):
                parts = max(1, -(-(to - at) // (2 * HALF)))
                out += [(item, p.view(np.int64)) for p in np.array_split(words[at:to], parts) if len(p)]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in out], pa.int64()), pa.array([w for _, w in out], pa.list_(pa.int64()))], names=["item_id", "words"])

    return save_step(benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).mapInArrow(cut, "item_id long, words array<long>").distinct(), "benchmark-passages")


def latent_space(passages: DataFrame, weights: np.ndarray, rank: int = 96, rounds: int = 3, seed: int = 11) -> np.ndarray:
    """An orthonormal basis (features x rank) of the passages' leading right singular vectors.

    Each round multiplies the basis by the passage matrix and its transpose.
    Tasks handle their own passages; Spark adds up the products, whose size
    does not depend on the number of passages.
    """
    spark = passages.sparkSession
    basis = np.random.default_rng(seed).standard_normal((FEATURES, rank)).astype(np.float32)
    blocks = 16
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(basis)

        def multiply(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            out = np.zeros_like(shared.value)
            for batch in batches:
                for words in batch.column(0):
                    f = _features(words.values.to_numpy().view(np.uint64))
                    w = weights[f] / max(1e-6, float(np.sqrt(np.sum(weights[f] ** 2))))
                    np.add.at(out, f, w[:, None] * (w @ shared.value[f]))
            parts = out.reshape(blocks, -1)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(blocks)), pa.array([p.tobytes() for p in parts], pa.binary())], names=["block", "product"])

        def add(group: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(p.as_py(), np.float32) for p in group.column("product"))
            return pa.table({"block": group.column("block")[:1], "product": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

        rows = passages.select("words").mapInArrow(multiply, "block long, product binary").groupBy("block").applyInArrow(add, "block long, product binary").collect()
        product = np.concatenate([np.frombuffer(r["product"], np.float32) for r in sorted(rows, key=lambda r: r["block"])]).reshape(FEATURES, rank)
        basis = np.linalg.qr(product + 1e-9 * basis)[0].astype(np.float32)
    return basis


def word_places(item: list[int]) -> dict[int, int]:
    """Where each word stands in the item: bit i is set for place i."""
    places: dict[int, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    return places


def ordered_share(places: dict[int, int], length: int, text: list[int]) -> float:
    """Length of the longest common subsequence of item and text as a part of the item's length."""
    full = (1 << length) - 1
    row = full
    for w in text:
        if hit := row & places.get(w, 0):
            row = ((row + hit) | (row - hit)) & full
    return (length - row.bit_count()) / length


class RareWords:
    """Which benchmark passages may have at least the part `least` of their words in a text.

    Such a text lacks at most the rest of the words. So of any selection that has
    `RARE_WORDS` more words than may be lacking, it holds that many at least. The
    rarest words are selected, as few other texts have them. Words with equal
    index bits count as equal, which can add passages but never lose one.
    """

    def __init__(self, passages: list[np.ndarray], weights: np.ndarray, least: float):
        self.enough = np.zeros(len(passages), dtype=np.int16)
        chosen = [np.zeros(0, dtype=np.int64)]
        for i, words in enumerate(passages):
            needed = int(np.ceil(least * len(words) - 1e-9))
            self.enough[i] = min(RARE_WORDS, needed)
            rarest = np.argsort(-weights[_features(words)], kind="stable")[: len(words) - needed + self.enough[i]]
            chosen.append(self._key(words[rarest]))
        keys = np.concatenate(chosen)
        order = np.argsort(keys, kind="stable")
        self.passage = np.repeat(np.arange(len(passages)), [len(c) for c in chosen[1:]])[order]
        self.begin = np.concatenate([[0], np.cumsum(np.bincount(keys, minlength=1 << INDEX_BITS))]).astype(np.int32)

    @staticmethod
    def _key(words: np.ndarray) -> np.ndarray:
        return (words >> np.uint64(64 - INDEX_BITS)).astype(np.int64)

    def candidates(self, words: np.ndarray, starts: np.ndarray, owner: np.ndarray, at: int, to: int) -> np.ndarray:
        """For each half passage from `at` to `to`, the benchmark passages that its surroundings may hold."""
        low, high = max(0, at - 1), min(len(starts), to + 2)
        bounds = np.append(starts[low:high], starts[high] if high < len(starts) else len(words))
        key = self._key(words[bounds[0] : bounds[-1]])
        begin = self.begin[key]
        times = self.begin[key + 1] - begin
        hit = np.flatnonzero(times)
        begin, times = begin[hit], times[hit]
        half = np.repeat(np.arange(high - low), np.diff(bounds))[hit]
        entry = np.arange(times.sum()) + np.repeat(begin - (np.cumsum(times) - times), times)
        cells = np.repeat(half, times) * len(self.enough) + self.passage[entry]
        counts = np.bincount(cells, minlength=(high - low) * len(self.enough)).astype(np.int16).reshape(high - low, -1)
        here = np.arange(at, to)
        total = counts[here - low]
        for step in (-1, 1, 2):
            near = np.flatnonzero((here + step >= low) & (here + step < high))
            near = near[owner[here[near] + step] == owner[here[near]]]
            total[near] += counts[here[near] + step - low]
        return total >= self.enough


def _half_sums(words: np.ndarray, first: np.ndarray, basis: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Projection and squared norm of every half passage, its first word, and its text."""
    counts = -(-np.diff(first) // HALF)
    owner = np.repeat(np.arange(len(counts)), counts)
    starts = first[:-1][owner] + HALF * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
    f = _features(words)
    w = weights[f]
    sums = np.zeros((len(starts), basis.shape[1]), dtype=np.float32)
    weighted = basis * weights[:, None]
    for at in range(0, len(starts), 1024):
        s = starts[at : at + 1024]
        end = starts[at + 1024] if at + 1024 < len(starts) else len(words)
        sums[at : at + 1024] = np.add.reduceat(weighted[f[s[0] : end]], s - s[0], axis=0)
    return sums, np.add.reduceat(w * w, starts) if len(starts) else w, starts, owner


def mark_leaks(docs: DataFrame, benchmark: DataFrame, rules: Rules = Rules(), rank: int = 96, block_items: int = 4000) -> DataFrame:
    """`docs` with `leaks`, the benchmark items whose passages a text holds; all other columns stay.

    Every passage of every text is searched, and none that meets `rules` is left
    out, whatever the size of the benchmark. Each leak has item_id, cosine,
    share and answer (whether the ending is there). Null and empty texts, and
    an empty benchmark, give empty lists. Benchmark passages are broadcast in
    blocks of `block_items`, so a large benchmark takes several passes.
    """
    weights = feature_weights(docs)
    passages = benchmark_passages(benchmark)
    blocks = max(1, -(-passages.count() // block_items))
    out = docs
    for block in range(blocks):
        part = passages.filter(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block)
        rows = part.collect()
        items = [(r["item_id"], np.array(r["words"], dtype=np.int64).view(np.uint64)) for r in rows]
        basis = latent_space(part, weights, rank)
        space = docs.sparkSession.sparkContext.broadcast((items, basis, weights))
        earlier = F.col("leaks") if block else F.array().cast(LEAKS)
        out = append_columns(out, [F.lower("text"), earlier], lambda space=space: _finder(space, rules), [("leaks", T.ArrayType(_LEAK))])
    return out


_LEAK = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("cosine", T.DoubleType()), T.StructField("share", T.DoubleType()), T.StructField("answer", T.BooleanType())])


def _finder(space, rules: Rules):
    items, basis, weights = space.value
    latent = np.zeros((len(items), basis.shape[1]), dtype=np.float32)
    for i, (_, words) in enumerate(items):
        latent[i] = weights[_features(words)] @ basis[_features(words)]
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-6)
    sought = [words.tolist() for _, words in items]
    places = [word_places(words) for words in sought]
    least = min(rules.share, rules.share_with_answer)
    rare = RareWords([words for _, words in items], weights, least)

    def run(texts: pa.Array, earlier: pa.Array) -> list[pa.Array]:
        words, first = hash_words(texts, strip=PUNCTUATION)
        found: list[dict] = [{x["item_id"]: x for x in e} for e in earlier.to_pylist()]
        sums, norms, starts, owner = _half_sums(words, first, basis, weights)
        joined = np.concatenate([owner[1:] == owner[:-1], [False]])[: len(owner)]
        after = np.minimum(np.arange(len(owner)) + 1, max(0, len(owner) - 1))
        for at in range(0, len(owner) if items else 0, 1024):
            part = slice(at, at + 1024)
            both = sums[part] + sums[after[part]] * joined[part, None]
            norm = np.sqrt(norms[part] + norms[after[part]] * joined[part])
            cosine = both @ latent.T / np.maximum(norm, 1e-6)[:, None]
            last = -1
            for p, i in np.argwhere((cosine >= rules.cosine) | rare.candidates(words, starts, owner, at, min(at + 1024, len(owner)))).tolist():
                text, item, length = int(owner[at + p]), items[i][0], len(sought[i])
                if p != last:
                    region = words[max(first[text], starts[at + p] - HALF) : min(first[text + 1], starts[at + p] + 3 * HALF)].tolist()
                    there, last = set(region), p
                # words that are there in any order bound those in the same order
                if sum(map(there.__contains__, sought[i])) < least * length:
                    continue
                share = ordered_share(places[i], length, region)
                answer = there.issuperset(sought[i][-rules.answer_words :])
                if share >= rules.share or answer and share >= rules.share_with_answer:
                    if share > found[text].get(item, {"share": 0.0})["share"]:
                        found[text][item] = {"item_id": item, "cosine": float(cosine[p, i]), "share": share, "answer": answer}
        return [pa.array([sorted(f.values(), key=lambda x: (x["item_id"] is None, x["item_id"])) for f in found], pa.list_(pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("share", pa.float64()), ("answer", pa.bool_())])))]

    return run


def drop_leaks(docs: DataFrame, benchmark: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The rows of `docs` that hold no benchmark passage."""
    packed = docs.select(F.struct("*").alias("row"), "text")
    return mark_leaks(packed, benchmark, rules).filter(F.size("leaks") == 0).select("row.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items: doc_id, item_id, cosine, share, answer."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return mark_leaks(docs, table(spark, tables_dir, "benchmark")).select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
