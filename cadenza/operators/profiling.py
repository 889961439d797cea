"""Profiling operators: summaries, quantiles, histograms, densities and group statistics.

Each operator computes its statistics with one grouped aggregate where it can
and returns the table behind a chart or report in long form. Exact quantiles
use Spark's `percentile`, which keeps one count per distinct value and merges
partial results map-side, so a crowded group does not hold all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.session import attach_row

SQL_TYPE_NAMES = {
    T.LongType: "bigint",
    T.IntegerType: "int",
    T.DoubleType: "double",
    T.StringType: "string",
    T.BooleanType: "boolean",
    T.FloatType: "float",
    T.ShortType: "smallint",
    T.DateType: "date",
    T.TimestampType: "timestamp",
    T.TimestampNTZType: "timestamp_ntz",
}
NUMERIC = (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.ShortType)


def unpivot_columns(df: DataFrame, ids: list[str], cols: list[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """Long form (ids..., name, value) of `cols`, all cast to double."""
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(ids, cols, name, value)


def quality_profile(df: DataFrame, key: str) -> DataFrame:
    """Per column: SQL type, rows, nulls, distinct non-null values, zeros and their share,
    and the surplus of rows over distinct keys (repeated on every row)."""
    fields = df.schema.fields
    aggs: list[Column] = [F.count("*").alias("_rows"), F.count_distinct(key).alias("_keys")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs += [F.count_if(c.isNull()).alias(f"_n{i}"), F.count_distinct(c).alias(f"_d{i}")]
        if isinstance(f.dataType, NUMERIC):
            aggs.append(F.count_if(c == 0).alias(f"_z{i}"))
    one = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        numeric = isinstance(f.dataType, NUMERIC)
        zeros = F.col(f"_z{i}") if numeric else F.lit(None).cast("long")
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(SQL_TYPE_NAMES.get(type(f.dataType), f.dataType.simpleString())).alias("data_type"),
                F.col("_rows").alias("rows"),
                F.col(f"_n{i}").alias("nulls"),
                F.col(f"_d{i}").alias("distinct_values"),
                zeros.alias("zeros"),
                (zeros / F.col("_rows")).alias("zero_share") if numeric else F.lit(None).cast("double").alias("zero_share"),
                (F.col("_rows") - F.col("_keys")).alias("key_surplus"),
            )
        )
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def numeric_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """n, min, max, mean, median and bias-corrected skewness per column, in one aggregate.

    skewness = g1 * sqrt(n (n - 1)) / (n - 2) with g1 = m3 / m2^1.5 (central
    moments divided by n); null when n < 3 or the column is constant.
    """
    long = unpivot_columns(df, [], cols).filter(F.col("value").isNotNull())
    n = F.count("value")
    m2 = F.var_pop("value")
    g = long.groupBy("column_name").agg(
        n.alias("n"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.median("value").alias("median"),
        m2.alias("_m2"),
        F.skewness("value").alias("_g1"),
    )
    nn = F.col("n").cast("double")
    skew = F.when((F.col("n") >= 3) & (F.col("_m2") > 0), F.col("_g1") * F.sqrt(nn * (nn - 1)) / (nn - 2))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(g, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "min",
        "max",
        "mean",
        "median",
        skew.alias("skewness"),
    )


def percentiles(df: DataFrame, col: Column, probs: list[float], exact: bool = True, accuracy: int = 10000) -> Column:
    """Exact (linear interpolation) or approximate percentile array of a column."""
    if exact:
        return F.percentile(col, F.array(*[F.lit(p) for p in probs]))
    return F.percentile_approx(col, F.array(*[F.lit(p) for p in probs]), accuracy)


def value_counts(df: DataFrame, col: str, rare_below: int = 100) -> DataFrame:
    """Frequency and share of each value, flagging rare values."""
    total = df.agg(F.count("*").alias("_total"))
    counts = df.groupBy(F.col(col).alias("value")).agg(F.count("*").alias("count"))
    return attach_row(counts, total).select(
        "value", "count", (F.col("count") / F.col("_total")).alias("share"), (F.col("count") < rare_below).alias("rare")
    )


def histogram(long: DataFrame, keys: list[str], value: str = "value", bins: int = 50) -> DataFrame:
    """Equal-width histogram per key group from min to max; the last bin holds the maximum.

    `long` has the key columns and a numeric `value`. Every bin 1..bins is
    listed, empty ones with count 0. density = count / (n * width), null
    when the width is 0 (then every value falls in bin 1).
    """
    vals = long.filter(F.col(value).isNotNull())
    stats = vals.groupBy(*keys).agg(F.min(value).alias("lo"), F.max(value).alias("hi"), F.count("*").alias("_n"))
    w = (F.col("hi") - F.col("lo")) / bins
    binned = vals.join(stats, keys).select(
        *keys,
        F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .otherwise(F.least(F.floor((F.col(value) - F.col("lo")) / w) + 1, F.lit(bins)))
        .cast("int")
        .alias("bin"),
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count("*").alias("count"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left").fillna(0, subset=["count"])
    return out.select(
        *keys,
        "bin",
        "lo",
        "hi",
        F.col("count").cast("long").alias("count"),
        F.when(w == 0, F.lit(None).cast("double")).otherwise(F.col("count") / (F.col("_n") * w)).alias("density"),
    )


def gaussian_kde(long: DataFrame, keys: list[str], grid: list[float], value: str = "value") -> DataFrame:
    """Gaussian kernel density on a fixed grid per key group, Scott's bandwidth sd * n^(-1/5).

    Values are first reduced to (value, count) per group, so the work is
    distinct values x grid points; the grid is a fixed small table.
    Groups with n < 2 or sd = 0 get null densities.
    """
    vals = long.filter(F.col(value).isNotNull())
    stats = vals.groupBy(*keys).agg(F.count("*").alias("_n"), F.stddev_samp(value).alias("_sd"))
    stats = stats.withColumn(
        "bandwidth",
        F.when((F.col("_n") >= 2) & (F.col("_sd") > 0), F.col("_sd") * F.pow(F.col("_n").cast("double"), -0.2)),
    )
    counts = vals.groupBy(*keys, F.col(value).alias("_v")).agg(F.count("*").alias("_c"))
    points = F.explode(F.array(*[F.lit(float(x)) for x in grid])).alias("x")
    z = (F.col("x") - F.col("_v")) / F.col("bandwidth")
    phi = F.exp(-0.5 * z * z) / F.sqrt(F.lit(2.0 * 3.141592653589793))
    dens = (
        counts.join(stats, keys)
        .filter(F.col("bandwidth").isNotNull())
        .select("*", points)
        .groupBy(*keys, "x")
        .agg(F.sum(F.col("_c") * phi).alias("_s"), F.first("_n").alias("_n"), F.first("bandwidth").alias("bw"))
        .select(*keys, "x", (F.col("_s") / (F.col("_n") * F.col("bw"))).alias("density"))
    )
    full = stats.select("*", points)
    return full.join(dens, [*keys, "x"], "left").select(*keys, "x", "bandwidth", "density")


def box_stats(df: DataFrame, by: str, col: str) -> DataFrame:
    """Quartiles, Tukey fences, whiskers at the furthest values inside them, and outlier counts."""
    q = df.groupBy(by).agg(
        F.count("*").alias("n"), percentiles(df, F.col(col), [0.25, 0.5, 0.75]).alias("_q")
    ).select(by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumn("_lo", F.col("q1") - 1.5 * iqr).withColumn("_hi", F.col("q3") + 1.5 * iqr)
    x = F.col(col).cast("double")
    w = df.select(by, col).join(q.select(by, "_lo", "_hi"), by).groupBy(by).agg(
        F.min(F.when(x >= F.col("_lo"), x)).alias("whisker_low"),
        F.max(F.when(x <= F.col("_hi"), x)).alias("whisker_high"),
        F.count_if((x < F.col("_lo")) | (x > F.col("_hi"))).alias("outliers"),
    )
    return q.join(w, by, "left").select(
        by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", F.col("outliers").cast("long")
    )


def group_stats(df: DataFrame, by: list[str], value: str, median: bool = True) -> DataFrame:
    """Count, mean, median and sample deviation per group (deviation null below 2 rows)."""
    aggs = [F.count("*").alias("n"), F.avg(value).alias("mean")]
    if median:
        aggs.append(F.median(value).alias("median"))
    aggs.append(F.when(F.count(value) >= 2, F.stddev_samp(value)).alias("sd"))
    return df.groupBy(*by).agg(*aggs)


def mean_ci(df: DataFrame, by: list[str], value: str, z: float = 1.96) -> DataFrame:
    """Mean with standard error and confidence half-width; null spreads below 2 rows."""
    g = group_stats(df, by, value, median=False)
    se = F.col("sd") / F.sqrt(F.col("n"))
    return g.select(
        *by, "n", "mean", "sd", se.alias("se"), (z * se).alias("ci95"),
        (F.col("mean") - z * se).alias("low"), (F.col("mean") + z * se).alias("high"),
    )


def rescale_across(df: DataFrame, part: list[str], value: str, out: str = "scaled", eps: float = 1e-9) -> DataFrame:
    """(x - min) / (max - min + eps), min and max over each partition of a small table."""
    w = Window.partitionBy(*part)
    return df.withColumn(
        out, (F.col(value) - F.min(value).over(w)) / (F.max(value).over(w) - F.min(value).over(w) + eps)
    )


def cumulative_share(counts: DataFrame, value: str, count: str = "count") -> DataFrame:
    """Running count and share over distinct values in ascending order.

    The input has one row per distinct value. Values are split into ranges by
    approximate quantiles, each range sums its own rows, and the small table
    of range totals supplies the offsets, so no single task holds every value.
    """
    bounds = counts.agg(F.percentile_approx(value, [i / 64 for i in range(1, 64)], 1000).alias("_b"))
    ranged = attach_row(counts, bounds).withColumn(
        "_r", F.size(F.filter(F.array_distinct("_b"), lambda b: b < F.col(value)))
    ).drop("_b")
    totals = ranged.groupBy("_r").agg(F.sum(count).alias("_t"))
    offsets = totals.select(
        "_r", (F.sum("_t").over(Window.orderBy("_r")) - F.col("_t")).alias("_off")
    )
    grand = counts.agg(F.sum(count).alias("_all"))
    w = Window.partitionBy("_r").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return attach_row(
        ranged.join(offsets, "_r").withColumn("cum_count", F.col("_off") + F.sum(count).over(w)), grand
    ).select(
        "*", (F.col("cum_count") / F.col("_all")).alias("cum_share")
    ).drop("_r", "_off", "_all")


def quantile_bins(df: DataFrame, col: str, q: int = 5, out: str = "bin") -> DataFrame:
    """Zero-based quantile bin closed on the right; coinciding edges merge."""
    edges = df.agg(F.array_distinct(percentiles(df, F.col(col), [i / q for i in range(1, q)])).alias("_edges"))
    return attach_row(df, edges).withColumn(
        out, F.size(F.filter("_edges", lambda e: e < F.col(col))).cast("int")
    ).drop("_edges")
