"""Free-text catalogue search and resolution of (artist, title) requests for every request at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import normalise_query
from cadenza.operators.text_search import substring_matches
from cadenza.plans.catalogue import recommendation_catalogue
from cadenza.sources.tables import read_table

SEARCH_RESULTS = 10


def search(requests: DataFrame, catalog: DataFrame, n: int = SEARCH_RESULTS) -> DataFrame:
    """Up to n tracks per request whose title or artists contain the normalised query.

    Per query the lowest-row_id track of each exact (title, artists) pair is
    kept, then tracks are ranked by popularity (ties to the lowest row_id).
    """
    req = requests.filter(F.col("query_text").isNotNull()).select("request_id", normalise_query("query_text").alias("q"))
    meta = catalog.select("track_id", "row_id", "track_name", "artists", "macro_genre", "popularity")
    hits = substring_matches(req, meta, "track_id", ["track_name", "artists"]).join(meta, "track_id")
    first = hits.groupBy("q", "track_name", "artists").agg(F.min_by(F.struct(*meta.columns), "row_id").alias("_t"))
    ranked = first.select("q", "_t.*").withColumn(
        "rank", F.row_number().over(Window.partitionBy("q").orderBy(F.col("popularity").desc(), F.col("row_id")))
    ).filter(F.col("rank") <= n)
    return req.join(ranked, "q").select(
        "request_id", F.col("rank").cast("int"), "track_id", "track_name", "artists", "macro_genre", "popularity"
    )


def search_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every free-text search request with up to ten matching catalogue tracks."""
    catalog, _ = recommendation_catalogue(spark, tables_dir)
    return search(read_table(spark, tables_dir, "search_requests"), catalog)


def resolve(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """One track per (artist, title) request: tier 1 searches 'title artist' (or the artist alone
    when the title is missing), tier 2 the artist alone; the most popular match of the first
    tier that finds any wins, ties to the lowest row_id."""
    req = requests.filter(F.col("artist_query").isNotNull())
    tier1 = F.when(F.col("title_query").isNotNull(), F.concat_ws(" ", "title_query", "artist_query")).otherwise(
        F.col("artist_query")
    )
    tiers = req.select("request_id", F.lit(1).alias("tier"), normalise_query(tier1).alias("q")).unionByName(
        req.filter(F.col("title_query").isNotNull()).select(
            "request_id", F.lit(2).alias("tier"), normalise_query("artist_query").alias("q")
        )
    )
    meta = catalog.select("track_id", "row_id", "track_name", "artists", "popularity")
    hits = substring_matches(tiers, meta, "track_id", ["track_name", "artists"]).join(meta, "track_id")
    best = hits.groupBy("q").agg(
        F.max_by(F.struct(*meta.columns), F.struct(F.col("popularity"), -F.col("row_id"))).alias("_t")
    )
    answered = tiers.join(best, "q").groupBy("request_id").agg(F.min_by(F.struct("tier", "_t"), "tier").alias("_a"))
    return answered.select(
        "request_id", F.col("_a.tier").cast("int").alias("tier"), F.col("_a._t.track_id").alias("track_id"),
        F.col("_a._t.track_name").alias("track_name"), F.col("_a._t.artists").alias("artists"),
        F.col("_a._t.popularity").alias("popularity"),
    )


def resolve_track_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each (artist, title) request to one catalogue track."""
    catalog, _ = recommendation_catalogue(spark, tables_dir)
    return resolve(read_table(spark, tables_dir, "search_requests"), catalog)
