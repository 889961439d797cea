"""Literal substring search of many queries against catalogue text, through the rarest piece of each query.

A text that contains a query contains each of its 3-letter pieces; a shorter
query is its own only piece. Only pieces that some query uses are looked up in
the texts. Each query is then joined on the piece that the fewest items hold,
and the few candidates are checked with a literal `contains`. Queries are
de-duplicated first, so a popular query is answered once. The empty query
matches every item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def _grams(text: Column, n: int) -> Column:
    length = F.length(text)
    return F.when(length < n, F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.transform(F.sequence(F.lit(1), length - n + 1), lambda i: F.substring(text, i, n)))
    )


def gram_index(items: DataFrame, item_id: str, texts: list[str]) -> DataFrame:
    """(gram, item) rows for every distinct 1-, 2- and 3-letter piece of the lower-cased texts."""
    pieces = [F.coalesce(_grams(F.lower(F.col(t)), n), F.array().cast("array<string>")) for t in texts for n in range(1, GRAM + 1)]
    return items.select(F.col(item_id).alias("item"), F.explode(F.array_distinct(F.flatten(F.array(*pieces)))).alias("gram"))


def substring_matches(queries: DataFrame, items: DataFrame, item_id: str, texts: list[str], q: str = "q") -> DataFrame:
    """All (q, item) pairs where some text column, lower-cased, contains q literally.

    `queries` holds a column `q` of already normalised query strings.
    """
    distinct_q = queries.select(q).filter(F.col(q).isNotNull()).distinct()
    own = F.when(F.length(q) < GRAM, F.array(q)).otherwise(_grams(F.col(q), GRAM))
    wanted = distinct_q.filter(F.length(q) > 0).select(q, F.explode(own).alias("gram"))
    index = gram_index(items, item_id, texts).join(wanted.select("gram").distinct(), "gram", "left_semi")
    held = index.groupBy("gram").agg(F.count("*").alias("items"))
    # a piece that no item holds is the rarest of all: its query has no match
    rarest = wanted.join(held, "gram", "left").groupBy(q).agg(F.min(F.struct(F.coalesce("items", F.lit(0)), "gram")).alias("best"))
    hits = rarest.select(q, F.col("best.gram").alias("gram")).join(index, "gram").select(q, "item")
    found = F.lit(False)
    for t in texts:
        found = found | F.coalesce(F.lower(F.col(t)).contains(F.col(q)), F.lit(False))
    verified = hits.join(items.select(F.col(item_id).alias("item"), *texts), "item").filter(found).select(q, F.col("item").alias(item_id))
    # the distinct queries hold the empty one at most once, so this side is one row
    empty = F.broadcast(distinct_q.filter(F.length(q) == 0))
    some_text = F.coalesce(*texts).isNotNull()
    everything = items.filter(some_text).select(F.lit("").alias(q), item_id).join(empty, q, "left_semi")
    return verified.unionByName(everything)
