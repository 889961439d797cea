"""Balanced shards by longest-processing-time scheduling.

Documents with equal texts form a group that must stay together. Groups go,
largest first, to the shard with the least load, which a heap yields. Only
groups above a fixed share of all bytes are scheduled one by one, and there can
be no more of them than one over that share. All smaller groups are first dealt
into a fixed number of packets by their digest, and the packets are scheduled
after the large groups by the same heap. So the schedule has a bounded length
whatever the table's size, and no row is left out.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadenza.llm.frames import save_step, table


def schedule(items: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of each (item, size): largest first, each to the least-loaded shard; ties by number."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(items, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed[item] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = 8, packets: int = 4096) -> DataFrame:
    """Place every document: doc_id, size, text_crc32, shard, slot.

    `size` is the text's UTF-8 length plus 1; null counts as empty. Equal texts
    share a shard. Loads differ by at most the largest group or packet. `slot`
    numbers a shard's documents from 0 without gaps. Repeated rows are placed
    each; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    hashed = save_step(
        docs.select(F.col("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("g"), F.unhex(F.md5(text.cast("binary"))).alias("digest"))
        .withColumn("packet", F.pmod("g", F.lit(packets)).cast("long")),
        "sizes",
    )
    total = hashed.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("n")).first()["n"]
    groups = hashed.groupBy("packet", "digest").agg(F.sum("size").alias("size"))
    # at most packets * shards groups can be this large
    large = groups.filter(F.col("size") * packets * shards >= total).select("digest", "size").collect()
    number = {bytes(r["digest"]): packets + i for i, r in enumerate(sorted(large, key=lambda r: bytes(r["digest"])))}
    alone = spark.createDataFrame([(bytearray(d), n) for d, n in number.items()], "digest binary, item long")
    placed = hashed.join(F.broadcast(alone), "digest", "left").withColumn("item", F.coalesce("item", "packet"))
    # one row for each packet and large group
    items = placed.groupBy("item").agg(F.sum("size").alias("size")).collect()
    shard_of = schedule([(r["item"], r["size"]) for r in items], shards)
    lookup = spark.createDataFrame(list(shard_of.items()), "item long, shard int")
    block = F.pmod(F.xxhash64("doc_id", "digest"), F.lit(packets)).cast("int")
    dealt = save_step(placed.join(F.broadcast(lookup), "item").select("doc_id", "size", "text_crc32", "shard", block.alias("block")), "shards")
    # slots: a number within a small block of the shard, after all blocks before it
    counts = dealt.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = counts.select("shard", "block", (F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")) - 1
    return dealt.withColumn("within", within).join(F.broadcast(before), ["shard", "block"]).select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within")).cast("long").alias("slot"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into eight shards of nearly equal bytes."""
    placed = assign_shards(table(spark, tables_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
