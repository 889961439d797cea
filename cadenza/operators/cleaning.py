"""Cleaning operators: null handling, imputation, range filters, title flags and de-duplication.

Every operator takes and returns a DataFrame and names its columns as
parameters. De-duplication is written as grouped aggregates (`min_by` /
`max_by` over a struct of the whole row) where one row per key is kept, so
repeated keys collapse map-side before the shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import checkpoint_dir

# Title variants: a bracket, hyphen, en dash or em dash, optional blanks, then
# one of these keywords (remix, remaster, live, acoustic, edit, radio edit,
# extended, instrumental, karaoke, cover, mix, original mix, vip, club, demo,
# re-record, stripped, unplugged, reprise, medley, mashup, interlude, bonus
# track, anniversary edition, deluxe edition / version, reissue, piano version,
# or a four-digit year before remaster). No word boundary follows the keyword.
VARIANT_AFTER_DELIMITER = (
    r"(?iU)[(\[\-–—]\s*(?:remix|remaster|live|acoustic|edit|radio\s*edit|extended"
    r"|instrumental|karaoke|cover|mix|original\s+mix|vip|club|demo|re-?record|stripped"
    r"|unplugged|reprise|medley|mashup|interlude|bonus\s+track|anniversary\s+edition"
    r"|deluxe\s+edition|deluxe\s+version|reissue|piano\s+version|\d{4}\s+remaster)"
)
# Phrases that mark a non-original wherever they occur, as whole words.
VARIANT_ANYWHERE = (
    r"(?iU)\bkaraoke\b|\btribute\b|\bsound.?alike\b|\bcover\s+version\b|\bmade\s+famous\s+by\b"
    r"|\boriginally\s+(?:performed|recorded)\s+by\b"
)
VARIANT_PATTERNS = (VARIANT_AFTER_DELIMITER, VARIANT_ANYWHERE)


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop a row when any listed column is null."""
    return df.dropna(how="any", subset=cols)


def impute_sentinel(
    df: DataFrame, col: str, by: str, sentinel: float = 0.0, global_fallback: bool = True
) -> DataFrame:
    """Replace `sentinel` in `col` by the median of the positive values of the row's group.

    A group without positive values takes the median of all positive values
    (or keeps the sentinel when `global_fallback` is false). Nulls stay null.
    Medians are exact; Spark's percentile aggregate keeps one count per
    distinct value and combines partial results map-side.
    """
    positive = F.when(F.col(col) > 0, F.col(col))
    medians = df.groupBy(by).agg(F.median(positive).alias("_group_median"))
    out = df.join(medians, by, "left")
    fallback = df.select(F.median(positive)).scalar() if global_fallback else F.lit(sentinel)
    fill = F.coalesce(F.col("_group_median"), fallback)
    return out.withColumn(col, F.when(F.col(col) == sentinel, fill).otherwise(F.col(col))).drop(
        "_group_median"
    ).select(*df.columns)


def impute_nulls(df: DataFrame, cols: list[str], strategy: str = "median", fit_on: DataFrame | None = None) -> DataFrame:
    """Fill nulls with the median, mean or mode of each column, fitted on `fit_on` (default `df`)."""
    src = fit_on if fit_on is not None else df
    agg = {"median": F.median, "mean": F.avg, "mode": lambda c: F.mode(c, True)}[strategy]
    stats = src.select(*[agg(F.col(c)).alias(c) for c in cols])
    return df.select(
        *[
            F.coalesce(F.col(c), stats.select(c).scalar()).alias(c) if c in cols else F.col(c)
            for c in df.columns
        ]
    )


def between_bounds(c: Column, lo: float | None, hi: float | None) -> Column:
    """Inclusive bounds; a null value fails."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= lo)
    if hi is not None:
        cond = cond & (c <= hi)
    return F.coalesce(cond, F.lit(False))


def filter_ranges(df: DataFrame, bounds: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Keep rows inside every inclusive bound (named columns or column expressions)."""
    cond = F.lit(True)
    for name, (lo, hi) in bounds.items():
        cond = cond & between_bounds(F.col(name), lo, hi)
    return df.filter(cond)


def variant_flag(c: Column | str, patterns: tuple[str, ...] = VARIANT_PATTERNS) -> Column:
    """True when the title matches any pattern; null titles are not variants."""
    col = F.col(c) if isinstance(c, str) else c
    cond = F.lit(False)
    for p in patterns:
        cond = cond | F.coalesce(col.rlike(p), F.lit(False))
    return cond


def dedup_first(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Keep the row with the smallest `order` per key (file order decides)."""
    cols = df.columns
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*cols), F.col(order)).alias("_row"))
        .select("_row.*")
    )


def dedup_best(df: DataFrame, keys: list[str], score: str, tie: str) -> DataFrame:
    """Keep the row with the highest `score` per key, ties to the smallest `tie`."""
    cols = df.columns
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*cols), F.struct(F.col(score), -F.col(tie))).alias("_row"))
        .select("_row.*")
    )


def cap_per_key(df: DataFrame, key: str, score: str, tie: str, n: int = 5) -> DataFrame:
    """Keep at most the `n` highest-scoring rows per key, ties to the smallest `tie`.

    The literal limit lets Spark keep a partial top n per partition before the
    shuffle, so a crowded key never sends all its rows to one task.
    """
    w = Window.partitionBy(key).orderBy(F.col(score).desc(), F.col(tie))
    return df.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= n).drop("_n")


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that occur more than once, with their counts."""
    return df.groupBy(*keys).count().filter(F.col("count") > 1)


def check_unique_key(df: DataFrame, keys: list[str]) -> None:
    """Raise when a key repeats. All repeated keys are written to a table that the error names."""
    repeated = duplicate_keys(df, keys)
    first = repeated.first()
    if first:
        path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/repeated-keys/{uuid.uuid4().hex}"
        repeated.write.parquet(path)
        raise ValueError(f"repeated key {keys}, such as {tuple(first)}; all of them are in {path}")


def lookup_table(df: DataFrame, key: str, value: str, ordinal: str = "ordinal") -> DataFrame:
    """Collapse a curated list into a dimension: a repeated key keeps its first
    position and takes the value of its last entry."""
    return df.groupBy(key).agg(
        F.max_by(F.col(value), F.col(ordinal)).alias(value), F.min(ordinal).alias(ordinal)
    )


def map_category(df: DataFrame, col: str, lookup: DataFrame, value: str, default: str, out: str | None = None) -> DataFrame:
    """Left lookup of `col` in a (key, value) dimension with a default for misses.

    The dimension is one row per key (see `lookup_table`); it is bounded by the
    number of categories, so the planner broadcasts it from its size statistics.
    """
    out = out or value
    dim = lookup.select(F.col(lookup.columns[0]).alias("_lk"), F.col(value).alias("_lv"))
    return (
        df.join(dim, df[col] == dim["_lk"], "left")
        .withColumn(out, F.coalesce(F.col("_lv"), F.lit(default)))
        .drop("_lk", "_lv")
    )
