"""Enrichment from curated lookups: artist regions, watched-artist trajectories and forecasts.

Lookups are tables supplied by the user (nationality list, watchlist, release
dates). Matching that is not an exact key (containment of a watched name,
title prefixes) is written as equi-joins on derived keys, so no track is
compared with every lookup row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import month_date, primary_value, significance_label
from cadenza.functions.distributions import f_test_p
from cadenza.operators import profiling as P
from cadenza.operators.cleaning import dedup_best
from cadenza.operators.text_search import substring_matches
from cadenza.plans.catalogue import catalogue_stages
from cadenza.session import attach_row
from cadenza.sources.tables import AUDIO_FEATURES, read_table

ANOVA_FEATURES = ["danceability", "energy", "valence", "acousticness", "tempo"]
TRAJECTORY_FEATURES = ["danceability", "energy", "valence", "acousticness", "speechiness", "tempo", "loudness"]
FORECAST_FEATURES = ["danceability", "energy", "valence", "acousticness", "tempo"]
FORECAST_YEARS = [2023, 2024, 2025]
PREFIX_WIDTH = 30


# ---------------------------------------------------------------- regions


def enrich_regions(tracks: DataFrame, regions: DataFrame) -> DataFrame:
    """Inner join of the trimmed primary artist to the nationality list (exact, case-sensitive)."""
    t = tracks.withColumn("primary_artist", primary_value("artists"))
    r = regions.select(
        F.col("artist").alias("primary_artist"), "pais", "region",
        F.coalesce(F.col("region_label"), F.col("region")).alias("region_label"),
    )
    return t.join(r, "primary_artist").select(
        "track_id", "track_name", "artists", "primary_artist", "popularity", "track_genre", *AUDIO_FEATURES,
        "pais", "region", "region_label",
    )


def nationality_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks with the country and region of their primary artist; unmatched tracks drop out."""
    return enrich_regions(catalogue_stages(spark, tables_dir).basic.unique, read_table(spark, tables_dir, "artist_regions"))


def region_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, median and sample deviation of popularity per region."""
    return P.group_stats(nationality_enrichment(spark, tables_dir), ["region_label"], "popularity")


def region_audio_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each feature per region after min-max scaling over all enriched rows."""
    e = nationality_enrichment(spark, tables_dir)
    bounds = e.agg(*[F.min(c).alias(f"lo_{c}") for c in AUDIO_FEATURES], *[F.max(c).alias(f"hi_{c}") for c in AUDIO_FEATURES])
    scaled = attach_row(e, bounds).select(
        "region_label",
        *[
            F.when(F.col(f"hi_{c}") == F.col(f"lo_{c}"), F.when(F.col(c).isNotNull(), F.lit(0.0)))
            .otherwise((F.col(c) - F.col(f"lo_{c}")) / (F.col(f"hi_{c}") - F.col(f"lo_{c}")))
            .alias(c)
            for c in AUDIO_FEATURES
        ],
    )
    long = scaled.unpivot(["region_label"], AUDIO_FEATURES, "feature", "v")
    return long.groupBy("region_label", "feature").agg(F.avg("v").alias("mean_scaled"))


def region_top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent fine genres per region with their share."""
    e = nationality_enrichment(spark, tables_dir)
    c = e.groupBy("region_label", "track_genre").agg(F.count("*").alias("count"))
    w = Window.partitionBy("region_label")
    ranked = c.withColumn("share", F.col("count") / F.sum("count").over(w)).withColumn(
        "rank", F.row_number().over(w.orderBy(F.col("count").desc(), F.col("track_genre"))).cast("int")
    )
    return ranked.filter(F.col("rank") <= 5).select("region_label", "rank", "track_genre", "count", "share")


def region_top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three primary artists with the highest mean popularity per region."""
    e = nationality_enrichment(spark, tables_dir)
    g = e.groupBy("region_label", "primary_artist").agg(
        F.avg("popularity").alias("mean_popularity"), F.count("*").alias("tracks")
    )
    w = Window.partitionBy("region_label").orderBy(F.col("mean_popularity").desc(), F.col("primary_artist"))
    return g.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= 3).select(
        "region_label", "rank", "primary_artist", "mean_popularity", "tracks"
    )


def one_way_anova(df: DataFrame, group: str, features: list[str], min_group: int = 0, min_groups: int = 2) -> DataFrame:
    """One-way F test per feature over groups with more than `min_group` non-null values.

    Two aggregates: per (feature, group) count, mean and sum of squared
    deviations; then per feature the between and within sums.
    """
    long = df.select(group, *[F.col(c).cast("double").alias(c) for c in features]).unpivot(
        [group], features, "feature", "x"
    ).filter(F.col("x").isNotNull())
    g = long.groupBy("feature", group).agg(
        F.count("x").alias("n"), F.avg("x").alias("m"), (F.var_pop("x") * F.count("x")).alias("ssw")
    ).filter(F.col("n") > min_group)
    tot = g.groupBy("feature").agg(
        F.count("*").alias("k"),
        F.sum("n").alias("_total"),
        (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("grand"),
        F.sum("ssw").alias("ss_within"),
    )
    ssb = g.join(tot, "feature").groupBy("feature").agg(
        F.sum(F.col("n") * (F.col("m") - F.col("grand")) ** 2).alias("ss_between")
    )
    out = tot.join(ssb, "feature").filter(F.col("k") >= min_groups)
    df1 = F.col("k") - 1
    df2 = F.col("_total") - F.col("k")
    ok = (F.col("k") >= 2) & (F.col("_total") > F.col("k")) & (F.col("ss_within") > 0)
    f = F.when(ok, (F.col("ss_between") / df1) / (F.col("ss_within") / df2))
    return out.select(
        "feature", F.col("k").cast("int").alias("k"), df1.cast("long").alias("df1"), df2.cast("long").alias("df2"),
        f.alias("f"),
    ).withColumn("p_value", F.when(F.col("f").isNotNull(), f_test_p(F.col("f"), F.col("df1"), F.col("df2"))))


def region_anova(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether regions differ in five audio features: F test over regions with more than 5 values."""
    e = nationality_enrichment(spark, tables_dir)
    a = one_way_anova(e, "region_label", ANOVA_FEATURES, min_group=5, min_groups=2)
    return a.select(
        "feature", F.col("k").alias("groups"), "f", "p_value", significance_label("p_value").alias("label")
    )


# ---------------------------------------------------------------- trajectories


def release_keys(dates: DataFrame) -> DataFrame:
    """One row per title: first position, and year and month of its last entry."""
    return dates.groupBy("title").agg(
        F.min("ordinal").alias("position"),
        F.max_by("year", "ordinal").alias("year"),
        F.max_by("month", "ordinal").alias("month"),
    )


def date_titles(tracks: DataFrame, dates: DataFrame, width: int = PREFIX_WIDTH) -> DataFrame:
    """Attach (year, month) by title: exact match first, else the first key (by position) whose
    first `width` characters start the title or that starts with the title's first `width`."""
    keys = release_keys(dates)
    exact = tracks.join(keys.withColumnRenamed("title", "track_name"), "track_name").select(
        "track_id", F.lit(0).alias("_tier"), "position", "year", "month"
    )
    # the title starts with the key's first `width` characters: equi-join on that prefix
    kp = keys.filter(F.length("title") >= 1).select(
        F.substring("title", 1, width).alias("_prefix"), "position", "year", "month"
    )
    tpre = tracks.filter(F.length("track_name") >= 1).select(
        "track_id",
        F.explode(F.transform(F.sequence(F.lit(1), F.least(F.length("track_name"), F.lit(width))),
                              lambda n: F.substring("track_name", 1, n))).alias("_prefix"),
    )
    by_key = tpre.join(kp, "_prefix").select("track_id", "position", "year", "month")
    # the key starts with the title's first `width` characters: explode key prefixes instead
    kpre = keys.filter(F.length("title") >= 1).select(
        F.explode(
            F.transform(F.sequence(F.lit(1), F.least(F.length("title"), F.lit(width))), lambda n: F.substring("title", 1, n))
        ).alias("_p"),
        "position", "year", "month",
    )
    by_title = tracks.select("track_id", F.substring("track_name", 1, width).alias("_p")).join(kpre, "_p").select(
        "track_id", "position", "year", "month"
    )
    prefix = by_key.unionByName(by_title).select("track_id", F.lit(1).alias("_tier"), "position", "year", "month")
    best = exact.unionByName(prefix).groupBy("track_id").agg(
        F.min_by(F.struct("year", "month"), F.struct("_tier", "position")).alias("_d")
    )
    return tracks.join(best, "track_id").select("*", F.col("_d.year").alias("release_year"), F.col("_d.month").alias("release_month")).drop("_d")


def watched_artist(tracks: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Tracks whose artists contain a watched name (literal, ignoring case), labelled with the
    first such name in list order."""
    names = watchlist.select("artist", "ordinal", F.lower("artist").alias("q"))
    hits = substring_matches(names, tracks.select("track_id", "artists"), "track_id", ["artists"], q="q")
    first = hits.join(names, "q").groupBy("track_id").agg(F.min_by("artist", "ordinal").alias("artista"))
    return tracks.join(first, "track_id")


def trajectory_table(tracks: DataFrame, watchlist: DataFrame, dates: DataFrame) -> DataFrame:
    t = date_titles(watched_artist(tracks, watchlist), dates)
    t = t.withColumn("release_date", month_date("release_year", "release_month"))
    best = dedup_best(t, ["track_name", "release_year", "artista"], "popularity", "row_id")
    return best.select(
        "track_id", "track_name", "artists", "artista", F.col("release_year").cast("int"),
        F.col("release_month").cast("int"), "release_date", "popularity", "danceability", "energy", "valence",
        "acousticness", "speechiness", "tempo", "loudness",
    )


def artist_trajectory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated tracks of the watched artists, one per (title, year, artist)."""
    return trajectory_table(
        catalogue_stages(spark, tables_dir).basic.unique,
        read_table(spark, tables_dir, "watchlist"),
        read_table(spark, tables_dir, "release_dates"),
    )


def yearly_means(traj: DataFrame) -> DataFrame:
    return traj.groupBy("artista", "release_year").agg(
        F.count("*").alias("tracks"), *[F.avg(c).alias(c) for c in TRAJECTORY_FEATURES]
    )


def trajectory_yearly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean features per watched artist and release year."""
    return yearly_means(artist_trajectory(spark, tables_dir))


def polynomial_forecast(series: DataFrame, entity: str, x: str, features: list[str], horizon: list[int]) -> DataFrame:
    """Least-squares trend per (entity, feature): degree 2 with five or more points, else 1.

    Years are centred on their mean; the normal equations are solved in
    closed form from grouped power sums, so every series is fitted by one
    aggregate. Forecasts are clipped to [0, 1], or [0, 250] for tempo.
    """
    long = series.select(entity, F.col(x).cast("double").alias("x"), *features).unpivot(
        [entity, "x"], features, "feature", "y"
    ).filter(F.col("y").isNotNull())
    w = Window.partitionBy(entity, "feature")
    c = long.withColumn("u", F.col("x") - F.avg("x").over(w)).withColumn("_xbar", F.avg("x").over(w))
    s = c.groupBy(entity, "feature").agg(
        F.count("*").alias("points"), F.first("_xbar").alias("xbar"),
        *[F.sum(F.pow("u", k)).alias(f"s{k}") for k in (1, 2, 3, 4)],
        F.sum("y").alias("t0"), F.sum(F.col("u") * F.col("y")).alias("t1"), F.sum(F.col("u") ** 2 * F.col("y")).alias("t2"),
    )
    n, s1, s2, s3, s4 = (F.col(k) for k in ("points", "s1", "s2", "s3", "s4"))
    t0, t1, t2 = F.col("t0"), F.col("t1"), F.col("t2")
    # degree 2: [n s1 s2; s1 s2 s3; s2 s3 s4] [a b c]' = [t0 t1 t2]'
    det = n * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)
    a2 = (t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)) / det
    b2 = (n * (t1 * s4 - s3 * t2) - t0 * (s1 * s4 - s3 * s2) + s2 * (s1 * t2 - t1 * s2)) / det
    c2 = (n * (s2 * t2 - t1 * s3) - s1 * (s1 * t2 - t1 * s2) + t0 * (s1 * s3 - s2 * s2)) / det
    a1 = t0 / n
    b1 = F.when(s2 > 0, t1 / s2).otherwise(F.lit(0.0))
    deg = F.when(n >= 5, F.lit(2)).otherwise(F.lit(1))
    coef = s.select(
        entity, "feature", "points", "xbar", deg.alias("degree"),
        F.when(n >= 5, a2).otherwise(a1).alias("a"),
        F.when(n >= 5, b2).otherwise(b1).alias("b"),
        F.when(n >= 5, c2).otherwise(F.lit(0.0)).alias("c"),
    )
    years = F.explode(F.array(*[F.lit(y) for y in horizon])).alias("year")
    out = coef.select("*", years)
    u = F.col("year") - F.col("xbar")
    raw = F.col("a") + F.col("b") * u + F.col("c") * u * u
    hi = F.when(F.col("feature") == "tempo", F.lit(250.0)).otherwise(F.lit(1.0))
    return out.select(
        entity, "feature", F.col("year").cast("int"), F.col("degree").cast("int"), F.col("points").cast("int"),
        F.least(F.greatest(raw, F.lit(0.0)), hi).alias("forecast"),
    )


def trajectory_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2023-2025 forecasts of five features per watched artist from a polynomial trend."""
    return polynomial_forecast(
        trajectory_yearly_means(spark, tables_dir), "artista", "release_year", FORECAST_FEATURES, FORECAST_YEARS
    )


def trajectory_rescaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each watched artist's yearly series rescaled to 0-1 within the artist (two or more years)."""
    ym = trajectory_yearly_means(spark, tables_dir)
    w_art = Window.partitionBy("artista")
    ym = ym.withColumn("_years", F.count("*").over(w_art)).filter(F.col("_years") >= 2)
    long = ym.unpivot(["artista", "release_year"], TRAJECTORY_FEATURES, "feature", "value")
    w = Window.partitionBy("artista", "feature")
    return long.select(
        "artista", "feature", "release_year", "value",
        ((F.col("value") - F.min("value").over(w)) / (F.max("value").over(w) - F.min("value").over(w) + 1e-9)).alias("scaled"),
    )


def career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watched artist: tracks, first-to-last year, popularity and three feature means."""
    t = artist_trajectory(spark, tables_dir)
    return t.groupBy("artista").agg(
        F.count("*").alias("tracks"),
        F.concat_ws("–", F.min("release_year").cast("string"), F.max("release_year").cast("string")).alias("years_active"),
        F.avg("popularity").alias("mean_popularity"),
        F.max("popularity").alias("max_popularity"),
        F.avg("danceability").alias("mean_danceability"),
        F.avg("energy").alias("mean_energy"),
        F.avg("valence").alias("mean_valence"),
    )

