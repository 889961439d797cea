"""Exploration of the catalogue: data quality, distributions, group profiles and rankings.

Every function takes (spark, tables_dir) and returns the table behind one
report or chart, built on the cleaning chain of `cadenza.plans.catalogue`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import primary_value, seeded_hash
from cadenza.operators import profiling as P
from cadenza.plans.catalogue import catalogue_stages
from cadenza.session import attach_row
from cadenza.sources.tables import AUDIO_FEATURES, read_table

SUMMARY_COLUMNS = ["popularity", "duration_min", *AUDIO_FEATURES]
HISTOGRAM_COLUMNS = ["popularity", "loudness", "tempo", "danceability", "energy", "duration_min"]
COHORT_FEATURES = [*AUDIO_FEATURES, "duration_min"]
GROUPINGS = ["explicit", "mode", "key", "time_signature", "macro_genre"]
ALL = "*"


def _model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue_stages(spark, tables_dir).model


def _unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue_stages(spark, tables_dir).basic.unique


def quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, nulls, distinct values and zeros of every raw column, and surplus rows per track id."""
    return P.quality_profile(read_table(spark, tables_dir, "tracks_raw"), "track_id")


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, min, max, mean, median and bias-corrected skewness of each numeric measure."""
    return P.numeric_summary(_model(spark, tables_dir), SUMMARY_COLUMNS)


def _tails(df: DataFrame, exact: bool) -> DataFrame:
    d = df.withColumn("duration_min", F.col("duration_ms") / 60000.0)
    q = d.agg(
        P.percentiles(d, F.col("loudness"), [0.01, 0.99], exact).alias("_l"),
        P.percentiles(d, F.col("duration_min"), [0.01, 0.99], exact).alias("_d"),
        F.count_if(F.col("duration_min") > 10).alias("_over"),
    )
    rows = F.array(
        F.struct(F.lit("loudness").alias("measure"), F.col("_l")[0].alias("p01"), F.col("_l")[1].alias("p99"),
                 F.lit(None).cast("long").alias("over_10_min")),
        F.struct(F.lit("duration_min").alias("measure"), F.col("_d")[0].alias("p01"), F.col("_d")[1].alias("p99"),
                 F.col("_over").cast("long").alias("over_10_min")),
    )
    return q.select(F.explode(rows).alias("r")).select(
        "r.measure", F.col("r.p01").cast("double").alias("p01"), F.col("r.p99").cast("double").alias("p99"), "r.over_10_min"
    )


def tail_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 1st and 99th percentiles of loudness and duration, and tracks over ten minutes."""
    return _tails(_unique(spark, tables_dir), exact=True)


def tail_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same tails from a mergeable quantile sketch: each returned value is a data value
    whose rank is within 1e-4 n of the exact rank (accuracy 10,000)."""
    return _tails(_unique(spark, tables_dir), exact=False)


def iqr_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles and Tukey fences of duration in minutes, before the range filter."""
    d = _unique(spark, tables_dir).withColumn("duration_min", F.col("duration_ms") / 60000.0)
    q = d.agg(P.percentiles(d, F.col("duration_min"), [0.25, 0.75]).alias("_q")).select(
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")
    )
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn(
        "lower_fence", F.col("q1") - 1.5 * F.col("iqr")
    ).withColumn("upper_fence", F.col("q3") + 1.5 * F.col("iqr"))
    x = F.col("duration_min")
    counts = attach_row(d.select("duration_min"), q).agg(
        F.count_if(x < F.col("lower_fence")).alias("below"),
        F.count_if(x > F.col("upper_fence")).alias("above"),
        F.count_if(x < 0.5).alias("under_half_min"),
        F.count_if(x > 15).alias("over_15_min"),
    )
    return attach_row(q, counts).select(
        "q1", "q3", "iqr", "lower_fence", "upper_fence",
        *[F.col(c).cast("long").alias(c) for c in ["below", "above", "under_half_min", "over_15_min"]],
    )


def genre_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency and share of each fine genre and macro-genre, rare below 100 tracks."""
    m = _model(spark, tables_dir)
    fine = P.value_counts(m, "track_genre").select(F.lit("track_genre").alias("level"), "*")
    macro = P.value_counts(m, "macro_genre").select(F.lit("macro_genre").alias("level"), "*")
    return fine.unionByName(macro).select("level", "value", F.col("count").cast("long"), "share", "rare")


def _with_all_group(df: DataFrame, by: str) -> DataFrame:
    """Each row twice: once under its group and once under '*' for all rows."""
    return df.withColumn("grp", F.explode(F.array(F.col(by), F.lit(ALL))))


def feature_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50-bin equal-width histograms of six measures, overall and per macro-genre."""
    long = P.unpivot_columns(_with_all_group(_model(spark, tables_dir), "macro_genre"), ["grp"], HISTOGRAM_COLUMNS)
    return P.histogram(long, ["column_name", "grp"], "value", 50).select(
        "column_name", "grp", "bin", "lo", "hi", "count", "density"
    )


def density_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of popularity per macro-genre and overall on x = 0..100."""
    long = _with_all_group(_model(spark, tables_dir), "macro_genre").select(
        "grp", F.col("popularity").cast("double").alias("value")
    )
    return P.gaussian_kde(long, ["grp"], [float(x) for x in range(101)])


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of popularity per macro-genre."""
    return P.box_stats(_model(spark, tables_dir), "macro_genre", "popularity")


def genre_feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean popularity and audio features per macro-genre."""
    return _model(spark, tables_dir).groupBy("macro_genre").agg(
        F.count("*").alias("tracks"), *[F.avg(c).alias(c) for c in ["popularity", *AUDIO_FEATURES]]
    )


def genre_profile_rescaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre means rescaled to 0-1 across genres after averaging (the radar chart)."""
    prof = genre_feature_profile(spark, tables_dir)
    long = P.unpivot_columns(prof, ["macro_genre"], AUDIO_FEATURES, "feature", "value")
    return P.rescale_across(long, ["feature"], "value").select("macro_genre", "feature", "value", "scaled")


def group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, median and sample deviation of popularity per value of each grouping in turn."""
    m = _model(spark, tables_dir)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(g).alias("grouping"), F.col(g).cast("string").alias("value")) for g in GROUPINGS])
    ).alias("_g")
    long = m.select("popularity", pairs).select("_g.grouping", "_g.value", "popularity")
    return P.group_stats(long, ["grouping", "value"], "popularity")


def group_mean_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean popularity per macro-genre with standard error and 95% half-width."""
    return P.mean_ci(_model(spark, tables_dir), ["macro_genre"], "popularity")


def zero_popularity_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of zero-popularity tracks per macro-genre; genres without any are omitted."""
    g = _model(spark, tables_dir).groupBy("macro_genre").agg(
        F.count("*").alias("tracks"), F.count_if(F.col("popularity") == 0).alias("zeros")
    )
    return g.filter(F.col("zeros") > 0).select(
        "macro_genre", "tracks", "zeros", (F.col("zeros") / F.col("tracks")).alias("share")
    )


def compare_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature means of zero-popularity tracks beside those of all other tracks."""
    m = _model(spark, tables_dir)
    zero = F.col("popularity") == 0
    nonzero = F.col("popularity") > 0
    one = m.agg(
        *[F.avg(F.when(zero, F.col(c))).alias(f"z_{c}") for c in COHORT_FEATURES],
        *[F.avg(F.when(nonzero, F.col(c))).alias(f"n_{c}") for c in COHORT_FEATURES],
    )
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.col(f"z_{c}").alias("mean_zero"), F.col(f"n_{c}").alias("mean_nonzero"))
            for c in COHORT_FEATURES
        ]
    )
    return one.select(F.explode(rows).alias("r")).select(
        "r.feature", "r.mean_zero", "r.mean_nonzero", (F.col("r.mean_zero") - F.col("r.mean_nonzero")).alias("difference")
    )


def artist_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty primary artists with most tracks, and the best three of them by mean popularity."""
    m = _model(spark, tables_dir).filter(F.col("artists").isNotNull())
    g = m.groupBy(primary_value("artists").alias("primary_artist")).agg(
        F.count("*").alias("tracks"),
        F.avg("popularity").alias("mean_popularity"),
        F.max("popularity").alias("max_popularity"),
    )
    top = g.orderBy(F.col("tracks").desc(), F.col("primary_artist")).limit(20)
    # at most twenty rows from here on
    top = top.withColumn(
        "count_rank", F.row_number().over(Window.orderBy(F.col("tracks").desc(), F.col("primary_artist"))).cast("int")
    )
    top = top.withColumn(
        "_b", F.row_number().over(Window.orderBy(F.col("mean_popularity").desc(), F.col("count_rank")))
    )
    return top.select(
        "count_rank", "primary_artist", "tracks", "mean_popularity", "max_popularity",
        F.when(F.col("_b") <= 3, F.col("_b")).cast("int").alias("best_rank"),
    )


def keep_top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the twenty fine genres with the highest median popularity."""
    u = _unique(spark, tables_dir)
    med = u.groupBy("track_genre").agg(F.median("popularity").alias("genre_median"))
    # one row per genre: a small table
    ranked = med.withColumn(
        "genre_rank",
        F.row_number().over(Window.orderBy(F.col("genre_median").desc(), F.col("track_genre"))).cast("int"),
    ).filter(F.col("genre_rank") <= 20)
    return u.join(F.broadcast(ranked), "track_genre").select(
        "track_id", "track_genre", "popularity", "genre_median", "genre_rank"
    )


def top_instrumental_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most popular tracks with instrumentalness above 0.9 and popularity above 60."""
    m = _model(spark, tables_dir).filter((F.col("instrumentalness") > 0.9) & (F.col("popularity") > 60))
    top = m.orderBy(F.col("popularity").desc(), F.col("row_id")).limit(10)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("popularity").desc(), F.col("row_id"))).cast("int").alias("rank"),
        "track_id", "track_name", "artists", "popularity", "instrumentalness", "macro_genre",
    )


def sample_tracks(spark: SparkSession, tables_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly n tracks with the smallest seeded md5 hash, reproducible in any engine."""
    m = _model(spark, tables_dir).select("track_id", seeded_hash(seed, "track_id").alias("hash_key"))
    top = m.orderBy("hash_key", "track_id").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("hash_key", "track_id")).cast("int").alias("sample_rank"),
        "track_id",
        "hash_key",
    )


def quantile_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity quintile bin of every track, coinciding edges merged."""
    return P.quantile_bins(_model(spark, tables_dir).select("track_id", "popularity"), "popularity", 5)


def feature_ecdf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of tracks at or below each distinct popularity value."""
    counts = _model(spark, tables_dir).groupBy(F.col("popularity").alias("value")).agg(F.count("*").alias("count"))
    return P.cumulative_share(counts, "value").select(
        "value", "count", F.col("cum_count").cast("long"), F.col("cum_share").alias("ecdf")
    )


def defaulted_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fine genres whose macro-genre is the default, and whether the lookup lacks them or maps them there."""
    s = catalogue_stages(spark, tables_dir)
    rows = s.model.filter(F.col("macro_genre") == "other").groupBy("track_genre").agg(F.count("*").alias("rows"))
    listed = s.genre_map.select("track_genre").distinct()
    return rows.join(listed.withColumn("_listed", F.lit(True)), "track_genre", "left").select(
        "track_genre",
        F.when(F.col("_listed"), F.lit("mapped")).otherwise(F.lit("unmapped")).alias("reason"),
        "rows",
    )


def label_encode_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes 0..k-1 for fine genres and macro-genres in sorted label order, with row counts."""
    m = _model(spark, tables_dir)
    parts = []
    for level in ["track_genre", "macro_genre"]:
        c = m.filter(F.col(level).isNotNull()).groupBy(F.col(level).alias("label")).agg(F.count("*").alias("rows"))
        # one row per label: a small table
        c = c.withColumn("code", (F.row_number().over(Window.orderBy("label")) - 1).cast("int"))
        parts.append(c.select(F.lit(level).alias("level"), "label", "code", "rows"))
    return parts[0].unionByName(parts[1])
