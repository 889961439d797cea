"""Byte-level BPE through a table of distinct words.

Spark splits all texts into words and counts them. The frequent words, a table
of bounded size, are encoded once and broadcast; each text then takes its ids
by position from that table. Words outside it are encoded once per batch where
they stand, so no position is ever shuffled. Decoding joins ids with the
vocabulary's pieces. The tokenizer's file is an argument; nothing is trained.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.frames import append_columns, save_step, table

_BLANK = r"\t-\r\x{85}\p{Z}"
#: The split rule of byte-level BPE: English endings, letters, digits, other signs, blanks.
WORD = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_BLANK}\p{{L}}\p{{N}}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+"


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _special(definition: str) -> str:
    """A pattern for texts that the word table does not cover: special tokens, and letters newer than the JVM."""
    marks = [t["content"] for t in json.loads(definition)["added_tokens"]]
    quoted = ["\\Q" + m.replace("\\E", "\\E\\\\E\\Q") + "\\E" for m in marks]
    return "|".join([*quoted, r"\p{Cn}"])


def pieces(definition: str) -> list[bytes]:
    """The bytes of every id. Vocabularies write a byte as a printable character: itself, or one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    parsed = json.loads(definition)
    found = parsed["model"]["vocab"] | {t["content"]: t["id"] for t in parsed["added_tokens"]}
    out = [b""] * (max(found.values()) + 1)
    for piece, i in found.items():
        out[i] = bytes(letters[c] for c in piece) if all(c in letters for c in piece) else piece.encode()
    return out


def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer, texts: list[str]) -> list[list[int]]:
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def split_words(text: Column, special: str) -> Column:
    """The words of a text, in order; null where the text must be encoded as a whole."""
    return F.when(~text.rlike(special), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))


def word_table(docs: DataFrame, definition: str, max_words: int) -> tuple[pa.Array, pa.Array]:
    """The most frequent distinct words of all texts, `max_words` at most, and the ids of each.

    All words are counted. A histogram of the counts gives the lowest count
    that still fits, so the words are never sorted as a whole.
    """
    words = docs.select(F.explode(split_words(F.coalesce("text", F.lit("")), _special(definition))).alias("word"))
    counts = save_step(words.groupBy("word").agg(F.count("*").alias("n")), "word-counts")
    steps = counts.groupBy(F.least("n", F.lit(100_000)).alias("n")).agg(F.count("*").alias("words")).orderBy(F.desc("n")).collect()
    least, total = 1 << 62, 0
    for step in steps:
        total += step["words"]
        if total > max_words:
            break
        least = step["n"]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            yield pd.DataFrame({"word": batch["word"], "ids": _encode(tokenizer, batch["word"].tolist())})

    rows = counts.filter(F.col("n") >= least).select("word").mapInPandas(encode, "word string, ids array<int>").toArrow()
    return rows.column("word").combine_chunks(), rows.column("ids").combine_chunks()


def _gather(flat: np.ndarray, offsets: np.ndarray, take: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the lists number `take`; also the running length before each."""
    sizes = (offsets[1:] - offsets[:-1])[take]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return flat[np.repeat(offsets[:-1][take] - ends[:-1], sizes) + np.arange(ends[-1])], ends


def _encoding(docs: DataFrame, definition: str, max_words: int) -> tuple[list[Column], Callable]:
    """The columns that encoding reads, and what makes a task's function from them to ids."""
    special = _special(definition)
    known = docs.sparkSession.sparkContext.broadcast(word_table(docs, definition, max_words))
    text = F.coalesce("text", F.lit(""))

    def make():
        tokenizer = _tokenizer(definition)
        words, ids = known.value
        base, base_offsets = ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)

        def run(split: pa.ListArray, whole: pa.Array) -> list[pa.Array]:
            found = split.flatten()
            at = pc.index_in(found, value_set=words)
            rare = found.filter(pc.is_null(at)).unique()
            late = pc.index_in(found, value_set=rare)
            at = pc.if_else(pc.is_null(at), pc.add(late, len(words)), at).to_numpy(zero_copy_only=False).astype(np.int64)
            direct = whole.drop_null()
            fresh = _encode(tokenizer, rare.to_pylist() + direct.to_pylist())
            flat = np.concatenate([base, np.fromiter((i for x in fresh for i in x), np.int32)])
            offsets = np.concatenate([base_offsets, base_offsets[-1] + np.cumsum([len(x) for x in fresh], dtype=np.int64)])
            # a text that is encoded as a whole takes part as one long word
            counts = pc.list_value_length(split).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            as_whole = whole.is_valid().to_numpy(zero_copy_only=False)
            starts = np.concatenate([[0], np.cumsum(counts)])
            at = np.insert(at, starts[:-1][as_whole], len(words) + len(rare) + np.arange(len(direct)))
            tokens, ends = _gather(flat, offsets, at)
            bounds = ends[np.concatenate([[0], np.cumsum(counts + as_whole)])]
            return [pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(tokens, pa.int32()))]

        return run

    return [split_words(text, special), F.when(text.rlike(special), text)], make


def _decoding(spark: SparkSession, definition: str) -> Callable:
    """What makes a task's function from ids to texts. The vocabulary's size is fixed, so it is broadcast."""
    table_ = spark.sparkContext.broadcast(pieces(definition))

    def make():
        found = pa.array(table_.value, pa.binary())

        def run(ids: pa.ListArray) -> list[pa.Array]:
            bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False))])
            joined = found.take(ids.flatten())
            data, offsets = joined.buffers()[2], np.frombuffer(joined.buffers()[1], np.int32, len(joined) + 1)
            raw = memoryview(data) if data is not None else memoryview(b"")
            return [pa.array([str(raw[offsets[a] : offsets[b]], "utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:])], pa.string())]

        return run

    return make


_IDS, _DECODED = ("token_ids", T.ArrayType(T.IntegerType())), ("decoded", T.StringType())


def encode_texts(docs: DataFrame, tokenizer_path: str, max_words: int = 200_000) -> DataFrame:
    """`docs` with `token_ids`, the ids of every whole text; all other columns stay.

    Ids equal those of the tokenizer itself without added special tokens; a
    special token's string in a text is that token. Null counts as empty.
    """
    inputs, make = _encoding(docs, _read(tokenizer_path), max_words)
    return append_columns(docs, inputs, make, [_IDS])


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """`encoded` with `decoded`, the text that `token_ids` stand for; null ids give an empty text.

    The vocabulary is the small side of the join from ids to pieces. Bytes that
    are no UTF-8 become replacement characters.
    """
    return append_columns(encoded, [F.col("token_ids")], _decoding(encoded.sparkSession, _read(tokenizer_path)), [_DECODED])


def encode_and_decode(docs: DataFrame, tokenizer_path: str, max_words: int = 200_000) -> DataFrame:
    """`docs` with `token_ids` and with `decoded`, the text read back from these ids.

    The result is that of `encode_texts` and `decode_ids`. Both run in one
    Python worker, where two steps would keep two workers per task.
    """
    definition = _read(tokenizer_path)
    inputs, encoder = _encoding(docs, definition, max_words)
    decoder = _decoding(docs.sparkSession, definition)

    def make():
        encode, decode = encoder(), decoder()

        def run(*columns: pa.Array) -> list[pa.Array]:
            ids = encode(*columns)
            return [*ids, *decode(*ids)]

        return run

    return append_columns(docs, inputs, make, [_IDS, _DECODED])


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode all documents, decode them again, and return doc_id, n_tokens, ids_sha256 and decoded_sha256.

    The default file is byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_and_decode(table(spark, tables_dir, "documents").select("doc_id", "text"), path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
