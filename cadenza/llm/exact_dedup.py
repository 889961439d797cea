"""Exact duplicates by a tree merge of digest runs.

Every partition reduces its own rows to a run: one entry per distinct text with
the smallest id and the number of copies. Runs then meet in rounds. In each
round a node takes, from `fan_in` nodes that differ in one digit of their
number, the share of the digest range that it will own, and merges them. After
the last round every node owns one range, complete, and no node ever held more
than its share. A text with very many copies shrinks `fan_in`-fold each round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.frames import save_step, table

#: Blanks that need a change: a run that starts with a tab or line break, or has several characters.
_UNEVEN_BLANKS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: str) -> Column:
    """The text with each run of ASCII blanks as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), _UNEVEN_BLANKS, " ")


def merge_runs(hashed: DataFrame, fan_in: int = 8) -> DataFrame:
    """Merge (id, digest, check) rows into one row per text: digest, check, keep_id, group_size.

    `check` is a second, independent checksum. It is part of the key at every
    level, so two texts merge only when both agree. Null ids never win against
    others.
    """
    rounds, wanted = 1, int(hashed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while fan_in**rounds < wanted:
        rounds += 1
    nodes = fan_in**rounds
    home = F.pmod("check", F.lit(nodes))
    runs = hashed.select("digest", "check", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), (F.spark_partition_id() % nodes).cast("long").alias("node"))
    for level in range(1, rounds + 1):
        span = fan_in**level
        node = F.col("node") - F.col("node") % span + home % span
        runs = runs.withColumn("node", node).groupBy("node", "digest", "check").agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    return runs.drop("node")


def find_copies(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest `doc_id` is kept; null and empty
    texts are equal. Rows that repeat an id and its text are all marked alike.
    """
    text = normalised("text")
    hashed = save_step(docs.select(F.col("doc_id").alias("id"), text.alias("t")).select("id", F.unhex(F.sha2("t", 256)).alias("digest"), F.xxhash64("t").alias("check")), "digests")
    return hashed.join(merge_runs(hashed, fan_in), ["digest", "check"]).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_copies(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """`docs` with one row per distinct text, that of the smallest `doc_id`; all columns stay.

    Of rows that repeat both the id and the text, one stays.
    """
    keep = find_copies(docs, fan_in).filter("kept").select(F.col("doc_id").alias("k"), F.col("text_sha256").alias("d")).distinct()
    packed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.sha2(normalised("text"), 256).alias("digest"))
    matched = packed.join(keep, F.col("id").eqNullSafe(F.col("k")) & (F.col("digest") == F.col("d")), "left_semi")
    return matched.dropDuplicates(["id", "digest"]).select("row.*")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of which, over the whole `documents` table."""
    return find_copies(table(spark, tables_dir, "documents"))
