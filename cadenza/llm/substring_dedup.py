"""Passages that repeat across documents, removed after their first document.

Every window of 50 words is anchored at its smallest word 8-gram, so equal
windows have equal anchors. Neighbouring windows with one anchor form a
passage. Passages that are equal as a whole need no search. The others, which
share an anchor but differ somewhere, go by anchor to shards. Each shard builds
an FM-index of its passages and streams them through it: matching statistics
from backward search tell which windows an earlier document also has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.fm_index import PassageIndex
from cadenza.llm.frames import append_columns, save_step, small_batches, table
from cadenza.llm.near_dedup import row_key
from cadenza.llm.words import hash_words, mix, powers, rolling

ANCHOR = 8
_BASE = 0xD6E8FEB86659FD93
#: Passages in one index. An anchor with more of them is split into single windows, which are equal or not.
SHARD_PASSAGES = 4000


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of `width` values, by doubling."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :])


def window_passages(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor, hash of all words, text number, first word in the text, windows."""
    empty = np.zeros(0, dtype=np.int64)
    if len(words) < width:
        return (empty,) * 5
    grams = rolling(words, ANCHOR)
    place = np.arange(len(grams), dtype=np.uint64)
    # high bits order the grams, low bits say where; ties go to the left
    smallest = _smallest(grams & ~np.uint64((1 << 28) - 1) | place, width - ANCHOR + 1) & np.uint64((1 << 28) - 1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(smallest)]
    inside = np.arange(len(smallest)) + width <= first[1:][text]
    starts = np.flatnonzero(inside & np.concatenate([[True], (smallest[1:] != smallest[:-1]) | (text[1:] != text[:-1])]))
    ends = np.flatnonzero(inside & np.concatenate([(smallest[1:] != smallest[:-1]) | (text[1:] != text[:-1]) | ~inside[1:], [True]])) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words) * powers(_BASE, len(words)), dtype=np.uint64)])
    whole = mix((sums[ends + width - 1] - sums[starts]) * powers(pow(_BASE, -1, 1 << 64), len(words) + 1)[starts] + (ends - starts).astype(np.uint64))
    return grams[smallest[starts].astype(np.int64)].view(np.int64), whole.view(np.int64), text[starts], starts - first[:-1][text[starts]], ends - starts


def _same_row(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id), F.col(text))


def repeated_windows(docs: DataFrame, width: int = 50) -> DataFrame:
    """Windows that a document with a smaller id also has: row, start (of the first), windows (in a row).

    `docs` has row, id and text. A row's windows are all judged on the input.
    """
    spark = docs.sparkSession
    small_batches(spark)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor, whole, text, start, windows = window_passages(*hash_words(batch.column(2)), width)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(whole), batch.column(0).take(pa.array(text)), batch.column(1).take(pa.array(text)), pa.array(start, pa.int32()), pa.array(windows, pa.int32())], names=["anchor", "whole", "row", "id", "start", "windows"])

    runs = save_step(docs.select("row", "id", "text").mapInArrow(scan, "anchor long, whole long, row long, id long, start int, windows int"), "passages")
    distinct = save_step(runs.groupBy("anchor", "whole").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.min(F.struct("id", "row", "start", "windows")).alias("at"), F.count("*").alias("times")), "distinct-passages")
    again = distinct.filter("times > 1").select("anchor", "whole", "first", F.col("at.row").alias("at_row"), F.col("at.start").alias("at_start"))
    later = F.col("id") > F.col("first")
    elsewhere = later | (F.col("row") != F.col("at_row")) | (F.col("start") != F.col("at_start"))
    others = save_step(runs.join(again, ["anchor", "whole"]).filter(elsewhere).select("row", "start", "windows", later.alias("later"), "at_row", "at_start"), "other-places")
    copied = others.filter("later").select("row", "start", "windows")

    anchors = distinct.groupBy("anchor").agg(F.count("*").alias("passages"), F.min("first").alias("a"), F.max("first").alias("b")).filter("passages > 1 and a < b")
    varied = distinct.select("anchor", "at.*").join(anchors.select("anchor", (F.col("passages") > SHARD_PASSAGES).alias("split")), "anchor")
    wanted = save_step(varied.groupBy("row").agg(F.collect_list(F.struct("anchor", "id", "start", "windows", "split")).alias("p")), "varied-passages")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "row", "id", "passage", "start", "split", "words"]
        for batch in batches:
            words, first = hash_words(batch.column(1))
            lists = batch.column(2)
            items = lists.flatten()
            text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            anchor, ids, start, windows, split = (items.field(i).to_numpy(zero_copy_only=False) for i in range(5))
            at, size = first[text] + start, np.where(split, 1, windows) + width - 1
            # a passage to be split gives one row for each window, under the window's own hash
            times = np.where(split, windows, 1)
            pick = np.repeat(np.arange(len(times)), times)
            shift = np.arange(len(pick)) - np.repeat(np.cumsum(times) - times, times)
            at, size = at[pick] + shift, size[pick]
            key = np.where(split[pick], rolling(words, width).view(np.int64)[np.minimum(at, max(0, len(words) - width))], anchor[pick]) if len(pick) else anchor[pick]
            size = np.where(split[pick], 0, size)
            offsets = np.concatenate([[0], np.cumsum(size)])
            flat = words[np.repeat(at - offsets[:-1], size) + np.arange(offsets[-1])].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(key), batch.column(0).take(pa.array(text[pick])), pa.array(ids[pick]), pa.array(start[pick].astype(np.int32)), pa.array((start[pick] + shift).astype(np.int32)), pa.array(split[pick]), pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(flat))], names=names)

    schema = "anchor long, row long, id long, passage int, start int, split boolean, words array<long>"
    passages = save_step(docs.select("row", "text").join(wanted, "row").mapInArrow(fetch, schema), "passage-words")
    single = passages.filter("split").select("anchor", "row", "id", "passage", "start")
    earliest = single.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter(F.col("last") > F.col("first"))
    split = single.join(earliest, "anchor").filter(F.col("id") > F.col("first")).select("row", "passage", "start", F.lit(1).alias("windows"))

    def search(group: pa.Table) -> pa.Table:
        lists = group.column("words").combine_chunks()
        offsets = lists.offsets.to_numpy().astype(np.int64)
        ids = group.column("id").to_numpy()
        index = PassageIndex(lists.values.to_numpy().view(np.uint64)[offsets[0] : offsets[-1]], offsets - offsets[0], ids, width)
        offsets = offsets - offsets[0]
        found = index.first_documents()
        owner = np.repeat(np.arange(len(ids)), np.diff(offsets))
        hit = np.flatnonzero((found >= 0) & (found < ids[owner]))
        # neighbouring windows of one passage become one interval
        fresh = np.concatenate([[True], (np.diff(hit) != 1) | (np.diff(owner[hit]) != 0)])[: len(hit)]
        begin = hit[fresh]
        length = np.diff(np.concatenate([np.flatnonzero(fresh), [len(hit)]]))
        passage = group.column("passage").to_numpy()[owner[begin]]
        start = passage + begin - offsets[owner[begin]]
        return pa.table({"row": pa.array(group.column("row").to_numpy()[owner[begin]]), "passage": pa.array(passage.astype(np.int32)), "start": pa.array(start.astype(np.int32)), "windows": pa.array(length.astype(np.int32))})

    whole = passages.filter("not split")
    shards = max(1, -(-whole.count() // SHARD_PASSAGES))
    searched = whole.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))).groupBy("shard").applyInArrow(search, "row long, passage int, start int, windows int")
    found = save_step(searched.unionByName(split), "found-windows")
    # a passage is searched at one place; its first document may have it at others too
    own = others.filter("not later").select(F.col("at_row"), F.col("at_start"), F.col("row").alias("own_row"), F.col("start").alias("own_start"))
    moved = found.join(own, (F.col("row") == F.col("at_row")) & (F.col("passage") == F.col("at_start")))
    repeated = moved.select(F.col("own_row").alias("row"), (F.col("own_start") + F.col("start") - F.col("passage")).alias("start"), "windows")
    return copied.unionByName(found.drop("passage")).unionByName(repeated)


def remove_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """`docs` with deduplicated text, and n_words and n_removed; all other columns stay.

    A word goes when a window of `width` words covers it that also starts in a
    document with a smaller `doc_id`. Kept words are joined by one space. Null
    texts have no words. Rows with the same id count as one document, so they
    take nothing from each other.
    """
    packed = docs.select(F.struct("*").alias("doc"), _same_row("doc_id", "text").alias("row"), row_key("doc_id", "text").alias("id"), "text")
    found = repeated_windows(packed.select("row", "id", "text"), width)
    ranges = save_step(found.groupBy("row").agg(F.collect_set(F.struct("start", "windows")).alias("cut")), "repeats")

    def make():
        def run(texts: pa.Array, cuts: pa.ListArray) -> list[pa.Array]:
            kept, total, removed = [], [], []
            for text, cut in zip(texts.cast(pa.binary()), cuts):
                words = (text.as_py() or b"").split()
                total.append(len(words))
                if cut.is_valid and len(cut):
                    keep = np.ones(len(words), dtype=bool)
                    start, windows = (cut.values.field(i).to_numpy() for i in range(2))
                    for a, n in zip(start.tolist(), windows.tolist()):
                        keep[a : a + n + width - 1] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            return [pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())]

        return run

    joined = packed.select("doc", "row", "text").join(ranges, "row", "left")
    out = append_columns(joined.select("doc", "text", "cut"), [F.col("text"), F.col("cut")], make, [("kept_text", T.StringType()), ("n_words", T.LongType()), ("n_removed", T.LongType())])
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return out.select(*[F.col("kept_text").alias("text") if c == "text" else F.col(f"doc.`{c}`") for c in names], "n_words", "n_removed")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document has, from all documents."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
