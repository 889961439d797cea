"""Declared schemas and readers for the catalogue, listening and lookup tables.

Schemas are fixed at the boundary instead of being inferred on every read, so a
malformed file fails loudly and column types never drift between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUDIO_FEATURES = [
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
]

TRACKS_RAW = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("artists", T.StringType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("explicit", T.BooleanType()),
        T.StructField("danceability", T.DoubleType()),
        T.StructField("energy", T.DoubleType()),
        T.StructField("loudness", T.DoubleType()),
        T.StructField("speechiness", T.DoubleType()),
        T.StructField("acousticness", T.DoubleType()),
        T.StructField("instrumentalness", T.DoubleType()),
        T.StructField("liveness", T.DoubleType()),
        T.StructField("valence", T.DoubleType()),
        T.StructField("tempo", T.DoubleType()),
        T.StructField("key", T.IntegerType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("time_signature", T.IntegerType()),
        T.StructField("track_genre", T.StringType()),
    ]
)

LISTENS = T.StructType(
    [
        T.StructField("listen_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

USER_PROFILES = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("history", T.ArrayType(T.StringType())),
        T.StructField("created_at", T.StringType()),
        T.StructField("last_updated", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("is_synthetic", T.BooleanType()),
    ]
)

USER_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("is_synthetic", T.BooleanType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("artist_query", T.StringType()),
        T.StructField("title_query", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

TASTE_REQUESTS = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("user_name", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in AUDIO_FEATURES]
    + [
        T.StructField("genre_filter", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

ARTIST_REGIONS = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("pais", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("region_label", T.StringType()),
    ]
)

GENRE_MAP = T.StructType(
    [
        T.StructField("track_genre", T.StringType()),
        T.StructField("macro_genre", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
    ]
)

RELEASE_DATES = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("ordinal", T.IntegerType()),
    ]
)

WATCHLIST = T.StructType(
    [T.StructField("artist", T.StringType()), T.StructField("ordinal", T.IntegerType())]
)

SCHEMAS: dict[str, T.StructType] = {
    "tracks_raw": TRACKS_RAW,
    "listens": LISTENS,
    "user_profiles": USER_PROFILES,
    "user_updates": USER_UPDATES,
    "search_requests": SEARCH_REQUESTS,
    "taste_requests": TASTE_REQUESTS,
    "artist_regions": ARTIST_REGIONS,
    "genre_map": GENRE_MAP,
    "release_dates": RELEASE_DATES,
    "watchlist": WATCHLIST,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` inside a folder of Parquet tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema.

    The declared schema is applied by the Parquet reader itself, so column
    pruning and filter push-down still reach the scan. Timestamps are UTC, so
    the session computes dates and hours in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_catalogue_csv(spark: SparkSession, path: str, schema: T.StructType = TRACKS_RAW) -> DataFrame:
    """Read a catalogue export: UTF-8 CSV files with a header row, columns in the order of `schema`.

    The export's unnamed leading column is taken as `row_id`. Quoted fields may
    hold commas, doubled quotes and line breaks, and text stays as it is, with
    its blanks, backslashes and carriage returns. An empty field is null, also
    between quotes; 'NA' and 'null' are text. A record that does not fit the
    schema stops the job. As records may span lines, each file is read by one
    task: large exports should come in several files.
    """
    found = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        # a given separator keeps carriage returns inside of fields
        .option("lineSep", "\n")
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .option("maxColumns", len(schema) + 1)
        .schema(schema)
        .csv(path)
    )
    text = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    return found.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in text})


def import_catalogue_csv(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Load a catalogue export into the raw track table at `out_path` and return that table."""
    write_table(read_catalogue_csv(spark, csv_path), out_path)
    return spark.read.schema(TRACKS_RAW).parquet(out_path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Overwrite a stage output; CSV outputs carry a header and no index."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)
