"""The catalogue cleaning chain, from the raw export to the recommendation catalogue.

Stages, each a DataFrame built lazily on the previous one:

1. `basic_clean`  - drop rows without names, impute unknown tempo by genre
   median, keep each track's first row (its genre is the first one listed);
2. `model_table`  - plausible durations and loudness only, derived features
   and the macro-genre;
3. `final_catalogue` - drop non-original versions, one row per exact
   title-artists pair, at most five versions per title;
4. `feature_catalogue` - z-scored audio features for similarity search.

The `write_*` jobs persist each stage and its side reports under a folder
given by the caller.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators.cleaning import (
    cap_per_key,
    check_unique_key,
    dedup_best,
    dedup_first,
    drop_incomplete,
    filter_ranges,
    impute_sentinel,
    lookup_table,
    map_category,
    variant_flag,
)
from cadenza.session import attach_row
from cadenza.sources.tables import AUDIO_FEATURES, read_table, write_table

NAME_COLUMNS = ["artists", "album_name", "track_name"]
RAW_COLUMNS = [
    "row_id", "track_id", "artists", "album_name", "track_name", "popularity", "duration_ms",
    "explicit", "danceability", "energy", "loudness", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo", "key", "mode", "time_signature", "track_genre",
]
DERIVED_COLUMNS = [
    "duration_min", "log_instrumentalness", "log_speechiness", "log_acousticness",
    "is_popular", "electronic_ratio", "macro_genre", "tempo_norm",
]
MODEL_COLUMNS = RAW_COLUMNS + DERIVED_COLUMNS
DEFAULT_MACRO_GENRE = "other"
DURATION_MIN_BOUNDS = (0.5, 15.0)
LOUDNESS_FLOOR = -40.0
MAX_VERSIONS_PER_TITLE = 5


# ---------------------------------------------------------------- stage 1


@dataclass
class BasicClean:
    long: DataFrame
    unique: DataFrame


def basic_clean(raw: DataFrame) -> BasicClean:
    """Rows with all names, tempo 0 imputed by genre median; then the first row per track."""
    long = impute_sentinel(drop_incomplete(raw, NAME_COLUMNS), "tempo", "track_genre", 0.0)
    unique = dedup_first(long, ["track_id"], "row_id").select(*RAW_COLUMNS)
    return BasicClean(long=long, unique=unique)


def basic_clean_report(raw: DataFrame) -> DataFrame:
    """Rows dropped for a missing name and tempo values that the imputation replaced."""
    named = F.col("artists").isNotNull() & F.col("album_name").isNotNull() & F.col("track_name").isNotNull()
    return raw.agg(
        F.count("*").alias("raw_rows"),
        F.count_if(~named).alias("dropped_null_names"),
        F.count_if(named & (F.col("tempo") == 0)).alias("tempo_imputed"),
    )


# ---------------------------------------------------------------- stage 2


def genre_lookup(genre_map: DataFrame) -> DataFrame:
    """One row per fine genre; a genre listed twice takes its last (highest-ordinal) label."""
    return lookup_table(genre_map, "track_genre", "macro_genre", "ordinal")


def plausible(df: DataFrame) -> DataFrame:
    """Durations between half a minute and fifteen minutes, loudness at least -40 dB."""
    lo, hi = DURATION_MIN_BOUNDS
    return filter_ranges(
        df.withColumn("_dmin", F.col("duration_ms") / 60000.0), {"_dmin": (lo, hi)}
    ).drop("_dmin").filter(F.coalesce(F.col("loudness") >= LOUDNESS_FLOOR, F.lit(False)))


def derive_features(df: DataFrame) -> DataFrame:
    """Duration in minutes, log1p of three skewed features, the popular flag and
    the energy-to-acousticness ratio."""
    return df.withColumns(
        {
            "duration_min": F.col("duration_ms") / 60000.0,
            "log_instrumentalness": F.log1p("instrumentalness"),
            "log_speechiness": F.log1p("speechiness"),
            "log_acousticness": F.log1p("acousticness"),
            "is_popular": (F.col("popularity") >= 50).cast("int"),
            "electronic_ratio": F.try_divide(F.col("energy"), F.col("acousticness") + 0.01),
        }
    )


def minmax_column(df: DataFrame, col: str, out: str) -> DataFrame:
    """(x - min) / (max - min) over the whole frame, 0 when the column is constant.

    The two bounds come from one global aggregate attached as a broadcast row,
    so no window spans the table.
    """
    bounds = df.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    span = F.col("_hi") - F.col("_lo")
    return attach_row(df, bounds).withColumn(
        out, F.when(span == 0, F.lit(0.0)).otherwise((F.col(col) - F.col("_lo")) / span)
    ).drop("_lo", "_hi")


def model_table(unique: DataFrame, genre_map: DataFrame) -> DataFrame:
    """The modelling table: plausible rows, derived features, macro-genre and scaled tempo."""
    kept = derive_features(plausible(unique))
    kept = map_category(kept, "track_genre", genre_lookup(genre_map), "macro_genre", DEFAULT_MACRO_GENRE)
    kept = minmax_column(kept, "tempo", "tempo_norm")
    return kept.select(*MODEL_COLUMNS)


def model_table_report(unique: DataFrame) -> DataFrame:
    """Rows removed by the duration bound and then by the loudness bound."""
    lo, hi = DURATION_MIN_BOUNDS
    dmin = F.col("duration_ms") / 60000.0
    dur_ok = F.coalesce(dmin.between(lo, hi), F.lit(False))
    loud_ok = F.coalesce(F.col("loudness") >= LOUDNESS_FLOOR, F.lit(False))
    return unique.agg(
        F.count_if(~dur_ok).alias("removed_duration"),
        F.count_if(dur_ok & ~loud_ok).alias("removed_loudness"),
    )


# ---------------------------------------------------------------- stage 3


def flag_variants(df: DataFrame, title: str = "track_name") -> DataFrame:
    return df.withColumn("is_variant", variant_flag(title))


def final_catalogue(model: DataFrame) -> DataFrame:
    """Originals only, one row per exact (title, artists), at most five per title."""
    originals = model.filter(~variant_flag("track_name"))
    best = dedup_best(originals, ["track_name", "artists"], "popularity", "row_id")
    return cap_per_key(best, "track_name", "popularity", "row_id", MAX_VERSIONS_PER_TITLE).select(*MODEL_COLUMNS)


def variant_rejects(model: DataFrame) -> DataFrame:
    """The reject log: every variant title removed from the catalogue."""
    return model.filter(variant_flag("track_name")).select("track_name", "artists", "macro_genre", "popularity")


def rejects_by_genre(model: DataFrame) -> DataFrame:
    return variant_rejects(model).groupBy("macro_genre").agg(F.count("*").alias("rejected"))


def rejected_featuring(model: DataFrame) -> DataFrame:
    """Variant rows whose title mentions 'feat' (reported only; they are still removed)."""
    return variant_rejects(model).filter(F.lower("track_name").contains("feat"))


# ---------------------------------------------------------------- funnel


def cleaning_funnel(raw: DataFrame, genre_map: DataFrame) -> DataFrame:
    """Rows left and lost after each stage, every stage counted on its own input."""
    named = drop_incomplete(raw, NAME_COLUMNS)
    basic = basic_clean(raw)
    lo, hi = DURATION_MIN_BOUNDS
    dur = filter_ranges(basic.unique.withColumn("_dmin", F.col("duration_ms") / 60000.0), {"_dmin": (lo, hi)})
    loud = dur.filter(F.coalesce(F.col("loudness") >= LOUDNESS_FLOOR, F.lit(False)))
    model = model_table(basic.unique, genre_map)
    originals = model.filter(~variant_flag("track_name"))
    best = dedup_best(originals, ["track_name", "artists"], "popularity", "row_id")
    capped = cap_per_key(best, "track_name", "popularity", "row_id", MAX_VERSIONS_PER_TITLE)
    stages = [
        ("raw", raw), ("null_names", named), ("unique_track", basic.unique), ("duration", dur),
        ("loudness", loud), ("variants", originals), ("title_artists", best), ("version_cap", capped),
    ]
    counts = None
    for i, (name, df) in enumerate(stages, start=1):
        c = df.agg(F.count("*").alias("rows_left")).select(
            F.lit(i).alias("stage_no"), F.lit(name).alias("stage"), "rows_left"
        )
        counts = c if counts is None else counts.unionByName(c)
    # eight rows: a single-partition window over them is trivially small
    w = Window.orderBy("stage_no")
    return counts.withColumn(
        "rows_lost", F.coalesce(F.lag("rows_left").over(w) - F.col("rows_left"), F.lit(0)).cast("long")
    ).select(F.col("stage_no").cast("int"), "stage", F.col("rows_left").cast("long"), "rows_lost")


# ---------------------------------------------------------------- stage 4


def scaling_stats(catalog: DataFrame, cols: list[str] = AUDIO_FEATURES) -> DataFrame:
    """Mean and population deviation of each feature; a deviation of 0 becomes 1.

    All come from one pass; one row per feature, so they can be saved and reused by later queries.
    """
    one = catalog.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("sd")).alias(f"s{i}") for i, c in enumerate(cols)])
    rows = [
        F.struct(
            F.lit(i).alias("position"), F.lit(c).alias("feature"), F.col(f"s{i}.mean").alias("mean"),
            F.when(F.col(f"s{i}.sd") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}.sd")).alias("sd"),
        )
        for i, c in enumerate(cols)
    ]
    return one.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def fitted_scaling(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """Bring the fitted statistics (one mean and one deviation per feature) to the driver.

    They are a handful of numbers; as literals they are folded into the
    projection and the catalogue is not re-aggregated by every later query.
    """
    return {r["feature"]: (r["mean"], r["sd"]) for r in stats.collect()}


def standardise(df: DataFrame, stats: DataFrame | dict, cols: list[str] = AUDIO_FEATURES, out: str = "features") -> DataFrame:
    """Add an array column of z-scores using saved or freshly fitted statistics."""
    fitted = stats if isinstance(stats, dict) else fitted_scaling(stats)
    return df.withColumn(
        out,
        F.array(*[(F.col(c) - F.lit(fitted[c][0])) / F.lit(fitted[c][1]) for c in cols]),
    )


def recommendable(catalog: DataFrame) -> DataFrame:
    """Rows usable for similarity: all nine features, the artists and the title present."""
    return catalog.dropna(how="any", subset=AUDIO_FEATURES + ["artists", "track_name"])


def feature_catalogue(final: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """The recommendation catalogue with raw features, z-scores and row order."""
    base = recommendable(final)
    stats = stats if stats is not None else scaling_stats(base)
    return standardise(base, stats).select(
        "row_id", "track_id", "track_name", "artists", "macro_genre", "popularity", *AUDIO_FEATURES, "features"
    )


INDEX_COLUMNS = ["track_id", "track_name", "artists", "macro_genre", "popularity", "features"]


# ---------------------------------------------------------------- from tables


@dataclass
class CatalogueStages:
    raw: DataFrame
    genre_map: DataFrame
    basic: BasicClean
    model: DataFrame
    final: DataFrame

    def features(self, stats: DataFrame | None = None) -> DataFrame:
        return feature_catalogue(self.final, stats)


def catalogue_stages(spark: SparkSession, tables_dir: str) -> CatalogueStages:
    raw = read_table(spark, tables_dir, "tracks_raw")
    genre_map = read_table(spark, tables_dir, "genre_map")
    basic = basic_clean(raw)
    model = model_table(basic.unique, genre_map)
    return CatalogueStages(raw, genre_map, basic, model, final_catalogue(model))


# ---------------------------------------------------------------- jobs


def write_basic_clean(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the long and unique tables and the cleaning report; return the report."""
    raw = read_table(spark, tables_dir, "tracks_raw")
    stages = basic_clean(raw)
    write_table(stages.long, os.path.join(out_dir, "tracks_long"))
    write_table(stages.unique, os.path.join(out_dir, "tracks_unique"))
    report = basic_clean_report(raw)
    write_table(report, os.path.join(out_dir, "basic_clean_report"))
    return spark.read.parquet(os.path.join(out_dir, "basic_clean_report"))


def write_model_table(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Check the track key, write the modelling table and the rows each bound removed."""
    s = catalogue_stages(spark, tables_dir)
    check_unique_key(s.basic.unique, ["track_id"])
    write_table(s.model, os.path.join(out_dir, "tracks_model"))
    write_table(model_table_report(s.basic.unique), os.path.join(out_dir, "model_table_report"))
    return spark.read.parquet(os.path.join(out_dir, "tracks_model"))


def write_final_catalogue(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the reject log, rejects per genre, the 'feat' audit and the final catalogue."""
    s = catalogue_stages(spark, tables_dir)
    model = s.model.persist()
    write_table(variant_rejects(model), os.path.join(out_dir, "removed_non_originals"))
    write_table(rejects_by_genre(model), os.path.join(out_dir, "rejects_by_genre"))
    write_table(rejected_featuring(model), os.path.join(out_dir, "rejected_featuring"))
    write_table(final_catalogue(model), os.path.join(out_dir, "tracks_clean_final"))
    model.unpersist()
    return spark.read.parquet(os.path.join(out_dir, "tracks_clean_final"))


def write_feature_index(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the z-scored feature table partitioned by macro-genre.

    Scaling statistics saved by an earlier run under `out_dir` are reused, so
    vectors written on different days stay comparable; otherwise they are
    fitted on the catalogue and saved.
    """
    stats_path = os.path.join(out_dir, "scaling_stats")
    s = catalogue_stages(spark, tables_dir)
    stats = _load_stats(spark, stats_path)
    if stats is None:
        write_table(scaling_stats(recommendable(s.final)), stats_path)
        stats = spark.read.parquet(stats_path)
    index = s.features(stats).select(*INDEX_COLUMNS)
    write_table(index, os.path.join(out_dir, "feature_index"), partition_by=["macro_genre"])
    return spark.read.parquet(os.path.join(out_dir, "feature_index"))


def _load_stats(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # a missing folder means nothing was saved yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


# ---------------------------------------------------------------- queries


def basic_clean_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per track: named rows only, tempo imputed, the first row of each track id."""
    return catalogue_stages(spark, tables_dir).basic.unique


def model_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The modelling table of plausible tracks with derived features and macro-genre."""
    return catalogue_stages(spark, tables_dir).model


def clean_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final catalogue: originals only, de-duplicated, at most five versions per title."""
    return catalogue_stages(spark, tables_dir).final


def cleaning_funnel_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = catalogue_stages(spark, tables_dir)
    return cleaning_funnel(s.raw, s.genre_map)


def build_feature_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The z-scored recommendation catalogue, one row per track."""
    return catalogue_stages(spark, tables_dir).features().select(*INDEX_COLUMNS)


def recommendation_catalogue(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """The feature catalogue (raw and z-scored features, row order) and its fitted statistics."""
    base = recommendable(catalogue_stages(spark, tables_dir).final)
    stats = fitted_scaling(scaling_stats(base))
    catalog = standardise(base, stats).select(
        "row_id", "track_id", "track_name", "artists", "macro_genre", "popularity", *AUDIO_FEATURES, "features"
    )
    return catalog, stats


def variant_reject_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reject log of the final catalogue: every non-original title removed, with its genre."""
    return variant_rejects(catalogue_stages(spark, tables_dir).model)


def rejected_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many non-original versions each macro-genre lost."""
    return rejects_by_genre(catalogue_stages(spark, tables_dir).model)
