"""Not-modified revisits of a web archive, resolved to the response they refer to.

A crawler that gets "304 Not Modified" stores a revisit without a body. Each
revisit is joined as of its time to the latest earlier full response of the
same canonical URL. The join runs over ranges of (URL, time), and each range
hands its last response on to the next, so even a URL with a large part of all
captures is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadenza.llm.frames import save_step

#: Headers that describe the stored body; a revisit must not replace them.
BODY_HEADERS = ("content-length", "content-encoding", "content-type", "content-range", "transfer-encoding", "content-md5", "digest")


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same page.

    Drops scheme, `www.`, default port and fragment, lower-cases the host and
    sorts the query's parameters. Null stays null.
    """
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    rest = F.regexp_replace(bare, r"^(?i)https?://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1)
    query = F.regexp_extract(rest, r"\?(.*)$", 1)
    ordered = F.array_join(F.array_sort(F.split(query, "&")), "&")
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query == "", "").otherwise(F.concat(F.lit("?"), ordered)))


def lower_headers(headers: Column) -> Column:
    """Headers with lower-case names; of names that differ in case only, the first stays."""
    entries = F.transform(F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>")), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.transform(entries, lambda e: e["key"])
    return F.map_from_entries(F.filter(entries, lambda e, i: F.array_position(names, e["key"]) == i + 1))


def merge_headers(stored: Column, revisit: Column) -> Column:
    """The stored response's headers, renewed by those that a revisit may change."""
    allowed = F.map_filter(revisit, lambda k, _: ~k.isin(*BODY_HEADERS))
    return F.map_concat(F.map_filter(stored, lambda k, _: ~F.map_contains_key(allowed, k)), allowed)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url_key, captured_at, outcome, response_id, headers.

    `records` has record_id, url, captured_at, status and headers (a map).
    Status 200 is a full response, 304 a revisit; others take no part. The
    response must be strictly earlier; of several at one time the largest id
    counts. `outcome` is `resolved`, `changed` (an ETag, or without one the
    modification date, differs) or `missing` (no earlier response; also for a
    null URL or time). `headers` is merged for resolved revisits and the
    revisit's own otherwise. Repeated rows are resolved each.
    """
    wanted = records.filter(F.col("status").isin(200, 304)).select("record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at", F.unix_micros(F.col("captured_at").cast("timestamp")).alias("t"), (F.col("status") == 200).alias("full"), lower_headers(F.col("headers")).alias("headers"))
    parts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = save_step(wanted.repartitionByRange(parts, "url_key", "t").withColumn("range", F.spark_partition_id()), "captures")
    known = ranged.filter("url_key is not null and t is not null")
    response = F.when(F.col("full"), F.struct("record_id", "headers"))
    order = F.when(F.col("full"), F.struct("t", "record_id"))
    earlier = Window.partitionBy("url_key", "range").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    within = known.withColumn("near", F.max_by(response, order).over(earlier)).filter(~F.col("full"))
    # one row for each range that a URL reaches into
    last = known.groupBy("url_key", "range").agg(F.max_by(response, order).alias("last"))
    before = Window.partitionBy("url_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    handed = last.select("url_key", "range", F.last("last", ignorenulls=True).over(before).alias("handed"))
    joined = within.join(handed, ["url_key", "range"], "left").withColumn("response", F.coalesce("near", "handed"))
    lost = ranged.filter("(url_key is null or t is null) and not full").withColumn("response", F.lit(None).cast(joined.schema["response"].dataType))
    rows = joined.select("record_id", "url_key", "captured_at", "headers", "response").unionByName(lost.select("record_id", "url_key", "captured_at", "headers", "response"))
    stored, own = F.col("response.headers"), F.col("headers")
    differs = lambda name: stored[name] != own[name]
    changed = F.coalesce(differs("etag"), differs("last-modified"), F.lit(False))
    outcome = F.when(F.col("response").isNull(), "missing").when(changed, "changed").otherwise("resolved")
    return rows.withColumn("outcome", outcome).select(
        "record_id", "url_key", "captured_at", "outcome", F.when(F.col("outcome") == "resolved", F.col("response.record_id")).alias("response_id"),
        F.when(F.col("outcome") == "resolved", merge_headers(stored, own)).otherwise(own).alias("headers"),
    )
