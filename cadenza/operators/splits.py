"""Reproducible splits and folds keyed on a hash of the row key.

The hash (first 8 hex digits of md5('<seed>:<key>')) is uniform on
[0, 2^32), so its top bits cut the rows into equally sized ranges. Exact
row numbers in hash order are then a window per (group, range) plus the
counts of the lower ranges: no window ever spans a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import seeded_hash

HASH_RANGE_BITS = 6


def with_hash(df: DataFrame, key: str, seed: int | str = 42, out: str = "h") -> DataFrame:
    return df.withColumn(out, seeded_hash(seed, key))


def hash_rank(df: DataFrame, groups: list[str], h: str, tie: str, out: str = "number") -> DataFrame:
    """Row number 1..m inside each group in (h, tie) order."""
    shift = 32 - HASH_RANGE_BITS
    r = df.withColumn("_hr", F.shiftright(F.col(h), shift))
    sizes = r.groupBy(*groups, "_hr").agg(F.count("*").alias("_c"))
    # at most 2^HASH_RANGE_BITS rows per group
    offsets = sizes.select(
        *groups, "_hr", (F.sum("_c").over(Window.partitionBy(*groups).orderBy("_hr")) - F.col("_c")).alias("_off")
    )
    w = Window.partitionBy(*groups, "_hr").orderBy(h, tie)
    return r.join(offsets, [*groups, "_hr"]).withColumn(out, F.col("_off") + F.row_number().over(w)).drop("_hr", "_off")


def holdout(df: DataFrame, key: str, test_share: float = 0.2, seed: int | str = 42) -> DataFrame:
    """split = 'test' when the key's hash falls in the lowest `test_share` of the hash range."""
    h = with_hash(df, key, seed)
    return h.withColumn("split", F.when(F.col("h") < test_share * 4294967296.0, "test").otherwise("train"))


def stratified_three_way(df: DataFrame, key: str, stratum: str, share: float = 0.2) -> DataFrame:
    """Within each stratum of m rows in hash order: the first round(share m) are 'test',
    the next as many 'validation', the rest 'train'."""
    ranked = hash_rank(with_hash(df, key), [stratum], "h", key)
    sizes = ranked.groupBy(stratum).agg(F.count("*").alias("_m"))
    c = F.floor(share * F.col("_m") + 0.5)
    return ranked.join(sizes, stratum).withColumn(
        "split",
        F.when(F.col("number") <= c, "test").when(F.col("number") <= 2 * c, "validation").otherwise("train"),
    ).drop("_m")


def folds(df: DataFrame, key: str, k: int = 5, stratum: str | None = None, out: str = "fold") -> DataFrame:
    """(number - 1) mod k, numbering in hash order overall or inside each stratum."""
    ranked = hash_rank(df if "h" in df.columns else with_hash(df, key), [stratum] if stratum else [], "h", key, "_num")
    return ranked.withColumn(out, ((F.col("_num") - 1) % k).cast("int")).drop("_num")
