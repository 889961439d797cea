"""Quality rules: is a document more like trusted texts than like the corpus it comes from?

Texts are seen as n-grams of one and two tokens, hashed into a fixed number of
buckets; a token is a run of letters and digits or a run of other marks. Two
multinomials over the buckets are counted: one from labelled, trusted
documents, one from the whole raw corpus. A document's score is the mean log
ratio of the two over its n-grams, so its length does not matter. One threshold,
set from labelled documents that did not train the trusted side, decides for
every document. Plain rules reject very short and very repetitive texts first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.frames import append_columns, save_step, small_batches, table
from cadenza.llm.words import hash_spans, mix, rolling, text_bytes, text_of, word_spans

#: Buckets of the hashed n-grams; also the most counts that reach Spark's driver.
BUCKETS = 1 << 16
#: Marks counted as symbols.
SYMBOLS = b"#*$%&|<>"
#: Scores are compared in steps of this size when the threshold is set.
STEP = 0.01

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of `marks` hold in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[offsets])


def text_counts(raw: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The numbers named in COUNTS, for each text of a batch."""
    starts, ends, first = word_spans(raw, offsets)
    words = hash_spans(raw, starts, ends)
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    letters = _per_text(~blank & (raw & 0xC0 != 0x80), offsets)
    symbols = _per_text(np.isin(raw, np.frombuffer(SYMBOLS, dtype=np.uint8)), offsets)

    # lines with a word; those equal to an earlier one of their text
    cut = np.zeros(len(raw) + 1, dtype=bool)
    cut[offsets] = True
    breaks = np.flatnonzero(raw == 10)
    begin = np.union1d(offsets[:-1], breaks + 1)
    begin = begin[begin < len(raw)]
    end = np.minimum(np.append(begin[1:], len(raw)), np.append(breaks, len(raw))[np.searchsorted(breaks, begin)])
    worded = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    begin, end = begin[worded], end[worded]
    owner = np.searchsorted(offsets, begin, "right") - 1
    lines = np.unique(mix(hash_spans(raw, begin, end) + mix(owner.astype(np.uint64))), return_index=True)[1]
    copies = np.bincount(owner, minlength=len(first) - 1) - np.bincount(owner[lines], minlength=len(first) - 1)

    # words in windows of three that come twice
    repeated = np.zeros(len(words) + 1, dtype=np.int64)
    text = text_of(first)
    at = np.flatnonzero(text[2:] == text[:-2])
    grams, inverse, number = np.unique(mix(rolling(words, 3)[at] + mix(text[at].astype(np.uint64))), return_inverse=True, return_counts=True)
    at = at[number[inverse] > 1]
    repeated[at] += 1
    repeated[at + 3] -= 1
    covered = np.concatenate([[0], np.cumsum(np.cumsum(repeated[:-1]) > 0)])
    return [np.diff(first), letters, symbols, copies, np.diff(covered[first])]


def hashed_grams(raw: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of a batch, and the text that each is from."""
    kind = np.full(256, 2, dtype=np.uint8)
    kind[[32, *range(9, 14)]] = 0
    kind[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
    kinds = np.concatenate([[0], kind[raw], [0]])
    edge = kinds[1:] != kinds[:-1]
    edge[offsets] = True
    at = np.flatnonzero(edge)
    starts, ends = at[:-1], at[1:]
    token = kinds[starts + 1] > 0
    starts, ends = starts[token], ends[token]
    tokens = hash_spans(raw, starts, ends)
    text = np.searchsorted(offsets, starts, "right") - 1
    pairs = text[1:] == text[:-1]
    grams = np.concatenate([mix(tokens), rolling(tokens, 2)[pairs]])
    return (grams % np.uint64(buckets)).astype(np.int64), np.concatenate([text, text[1:][pairs]])


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All labelled ids (id, good, training): a document is good if all its labels say so.

    About half of them, chosen by hash, are for training, the others set the threshold.
    """
    known = labels.filter("doc_id is not null and quality is not null").groupBy(F.col("doc_id").alias("id")).agg((F.min("quality") > 0).alias("good"))
    return known.join(docs.select(F.col("doc_id").alias("id")), "id", "left_semi").withColumn("training", F.xxhash64("id", F.lit("half")) % 2 == 0)


def fit_quality(docs: DataFrame, known: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """The log ratio of each bucket: trusted documents against all of `docs`.

    Every text is counted. Both sides get one more n-gram per bucket, at the
    size of the trusted side, so rare n-grams weigh little. Without trusted
    documents all ratios are 0.
    """
    trusted = known.filter("good and training").select(F.col("id"), F.lit(True).alias("trusted"))
    # the trusted ids grow with the corpus, so they are merged with the texts and not broadcast
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(trusted.hint("merge"), "id", "left").select("text", F.coalesce("trusted", F.lit(False)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, buckets), dtype=np.int64)
        for batch in batches:
            grams, text = hashed_grams(*text_bytes(batch.column(0)), buckets)
            total[0] += np.bincount(grams, minlength=buckets)
            total[1] += np.bincount(grams[batch.column(1).to_numpy(zero_copy_only=False)[text]], minlength=buckets)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0][used]), pa.array(total[1][used])], names=["bucket", "raw", "trusted"])

    small_batches(docs.sparkSession)
    sums = texts.mapInArrow(count, "bucket long, raw long, trusted long").groupBy("bucket").agg(F.sum("raw"), F.sum("trusted")).collect()
    raw, good = np.zeros(buckets), np.zeros(buckets)
    for bucket, r, t in sums:
        raw[bucket], good[bucket] = r, t
    share = good.sum() / max(1.0, raw.sum())
    return np.log((good + 1) / (raw * share + 1))


def score_quality(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """`docs` with the numbers of COUNTS and `quality_score` of every whole text; all other columns stay.

    Null and empty texts count as texts without words and score 0. Nothing is
    shuffled and repeated rows stay.
    """

    def make():
        def batch(texts: pa.Array) -> list[pa.Array]:
            raw, offsets = text_bytes(texts)
            grams, text = hashed_grams(raw, offsets, len(ratios))
            total = np.bincount(text, weights=ratios[grams], minlength=len(texts))
            score = total / np.maximum(1, np.bincount(text, minlength=len(texts)))
            return [*(pa.array(c, pa.int64()) for c in text_counts(raw, offsets)), pa.array(score, pa.float64())]

        return batch

    return append_columns(docs, [F.col("text")], make, [*((name, T.LongType()) for name in COUNTS), ("quality_score", T.DoubleType())])


def choose_threshold(scored: DataFrame, known: DataFrame) -> float:
    """The score from which documents are kept, from labelled documents that did not train the trusted side.

    It is the cut with the best mean of kept good and dropped bad documents;
    of several, the middle of the lowest stretch. Without both kinds of
    labels nothing is cut.
    """
    step = F.greatest(F.lit(-10 / STEP), F.least(F.lit(10 / STEP), F.floor(F.col("quality_score") / STEP))).cast("long")
    fresh = scored.filter(~failed_rules()).join(known.filter("not (good and training)"), F.col("doc_id") == F.col("id"))
    rows = sorted(fresh.groupBy(step.alias("step")).agg(F.sum(F.col("good").cast("long")), F.sum((~F.col("good")).cast("long"))).collect())
    steps, good, bad = np.array(rows, dtype=np.int64).reshape(-1, 3).T
    if not good.sum() or not bad.sum():
        return float("-inf")
    value = np.concatenate([[0], np.cumsum(bad)]) / bad.sum() - np.concatenate([[0], np.cumsum(good)]) / good.sum()
    best = int(value.argmax())
    # the lowest step that stays, and the gap below it
    return float(steps[best - 1] + 1 + steps[best]) / 2 * STEP if best else float("-inf")


def failed_rules() -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of all documents are worth keeping: doc_id, the numbers of COUNTS, base_failed, quality_score, kept."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    known = save_step(labelled(docs, table(spark, tables_dir, "labels")), "labelled-ids")
    scored = save_step(score_quality(docs, fit_quality(docs, known)).drop("text"), "quality-scores")
    threshold = choose_threshold(scored, known)
    return scored.select("doc_id", *COUNTS, failed_rules().alias("base_failed"), "quality_score", (~failed_rules() & (F.col("quality_score") >= threshold)).alias("kept"))
