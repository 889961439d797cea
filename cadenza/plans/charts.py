"""Weekly charts of the most heard tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.plans.catalogue import basic_clean
from cadenza.plans.users import ingest
from cadenza.session import cut_lineage
from cadenza.sources.tables import read_table

CHART_SIZE = 50
WEEK_S = 7 * 86400
#: The first Monday after the epoch, 1970-01-05, in seconds.
FIRST_MONDAY_S = 4 * 86400


def weekly_plays(accepted: DataFrame) -> DataFrame:
    """Plays and listeners of every track heard in a week; listens without a time are left out.

    Weeks start on Monday in UTC, whatever the session's time zone.
    """
    weeks = F.floor((F.unix_seconds("ts") - FIRST_MONDAY_S) / WEEK_S)
    monday = F.date_add(F.lit("1970-01-05").cast("date"), (weeks * 7).cast("int"))
    heard = accepted.filter(F.col("ts").isNotNull()).withColumn("week", monday)
    return heard.groupBy("week", "track_id").agg(F.count("*").alias("plays"), F.count_distinct("user_name").alias("listeners"))


def ranks_of(wanted: DataFrame, totals: DataFrame) -> DataFrame:
    """The rank in its week of each wanted (week, track_id), without sorting whole weeks.

    The wanted tracks of a week, few by construction, cut its order into
    pieces. Counting the tracks in each piece gives how many are ahead.
    """
    cuts = wanted.join(totals, ["week", "track_id"]).groupBy("week").agg(F.array_sort(F.collect_list("place")).alias("cuts"))
    pieces = totals.join(cuts, "week").select("week", F.size(F.filter("cuts", lambda c: c <= F.col("place"))).alias("piece"))
    counted = pieces.groupBy("week", "piece").agg(F.count("*").alias("n"))
    # one row per wanted track and week
    ahead = F.sum("n").over(Window.partitionBy("week").orderBy("piece")) - F.col("n")
    numbered = cuts.select("week", F.posexplode("cuts").alias("at", "place")).select("week", (F.col("at") + 1).alias("piece"), "place.track_id")
    return counted.select("week", "piece", (ahead + 1).cast("int").alias("rank")).join(numbered, ["week", "piece"]).select("week", "track_id", "rank")


def charts(accepted: DataFrame, titles: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """The `size` most heard tracks of each week with their rank the week before.

    Ties in plays go to more listeners, then to the smaller track id. Tracks
    that `titles` lacks stay, without a title.
    """
    place = F.struct((-F.col("plays")).alias("plays"), (-F.col("listeners")).alias("listeners"), "track_id")
    totals = cut_lineage(weekly_plays(accepted).withColumn("place", place))
    top = totals.withColumn("rank", F.row_number().over(Window.partitionBy("week").orderBy("place"))).filter(F.col("rank") <= size)
    before = ranks_of(top.select(F.date_sub("week", 7).alias("week"), "track_id"), totals)
    before = before.select(F.date_add("week", 7).alias("week"), "track_id", F.col("rank").alias("previous_rank"))
    named = top.join(before, ["week", "track_id"], "left").join(titles.select("track_id", "track_name", "artists"), "track_id", "left")
    return named.select("week", "rank", "track_id", "track_name", "artists", "plays", "listeners", "previous_rank")


def weekly_track_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty most heard tracks of every week, from all accepted listens."""
    accepted = ingest(read_table(spark, tables_dir, "listens"), read_table(spark, tables_dir, "user_profiles")).accepted
    return charts(accepted, basic_clean(read_table(spark, tables_dir, "tracks_raw")).unique)
