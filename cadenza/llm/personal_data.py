"""Personal data by patterns and by the company they keep.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers.
These are the seeds: the two words before a seed are a lexical pattern, the
whole value, blanks included, is its instance. Patterns and instances then lend each other trust over a
few rounds, and patterns of high trust reveal identifiers that no fixed pattern
knows. All of it runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadenza.llm.frames import save_step, table

_LOCAL = "[A-Za-z0-9._%+-]"
#: Possessive forms of the plain patterns; an address may start where the last match ended or where its characters begin.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Any word that could be an identifier.
WORD = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
OTHER = "identifier"
KINDS = [*PATTERNS, OTHER]
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    card = F.length(digits).between(14, 19)
    return (
        F.when(kind == "ip", value.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$"))
        .when(kind == "card", F.when(card, _luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def _matches(text: Column, pattern: str) -> Column:
    """Each match with the length and the last words of the text since the match before."""
    gaps = F.split(text, pattern, -1)
    return F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m, i: F.struct(F.length(gaps[i]).alias("gap"), F.right(gaps[i], F.lit(80)).alias("before"), m.alias("value")))


def find_matches(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows with a number (row, doc_id), and all matches: row, kind, start, end, value, before."""
    text = F.col("text")
    found = F.array(*[F.struct(F.lit(k).alias("kind"), _matches(text, p).alias("m")) for k, p in (PATTERNS | {OTHER: WORD}).items()])
    scanned = save_step(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.when(text.rlike("[0-9@]"), found).alias("found")), "matches")
    rows = scanned.select("row", F.explode("found").alias("f")).select("row", "f.kind", F.posexplode("f.m").alias("i", "m")).select("row", "kind", "i", "m.*")
    so_far = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    placed = rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
    return scanned.select("row", "doc_id"), placed.select("row", "kind", "start", "end", "value", "before")


def discover(words: DataFrame, rounds: int = 3, least_seeds: int = 5, trust: float = 0.9) -> DataFrame:
    """Words in contexts that nearly always hold personal data.

    `words` has row, start, end, value, before and seed: whole values that a
    fixed pattern knows are seeds, single words outside them are not. A context's score is the mean trust of its distinct values, an
    unknown value's trust is that of its best context. Contexts need
    `least_seeds` different seeds, so repeated documents prove nothing.
    """
    last_two = F.lower(F.regexp_extract("before", r"(\S+\s+\S+)\s+\S*$", 1))
    seen = words.withColumn("context", F.regexp_replace(last_two, r"\s+", " ")).filter((F.col("context") != "") & F.col("value").rlike("[0-9].*[0-9].*[0-9].*[0-9]|@"))
    edges = save_step(seen.groupBy("context", "value").agg(F.max("seed").alias("seed")), "contexts")
    able = edges.groupBy("context").agg(F.sum(F.col("seed").cast("int")).alias("seeds")).filter(F.col("seeds") >= least_seeds).select("context")
    edges = edges.join(able, "context")
    values = edges.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("trust"))
    for _ in range(rounds):
        contexts = edges.join(values, "value").groupBy("context").agg(F.avg("trust").alias("score"))
        values = edges.join(contexts, "context").groupBy("value").agg(F.max(F.when(F.col("seed"), 1.0).otherwise(F.col("score"))).alias("trust"))
    good = edges.join(values, "value").groupBy("context").agg(F.avg("trust").alias("score")).filter(F.col("score") >= trust)
    return seen.filter(~F.col("seed")).join(good, "context").select("row", F.lit(OTHER).alias("kind"), "start", "end", "value")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, spans (kind, start, end, value), base (those of the fixed patterns).

    Positions are code points, the end exclusive; spans go by start, then kind.
    Null and empty texts have none. Repeated rows are searched each.
    """
    rows, placed = find_matches(docs)
    base = placed.filter((F.col("kind") != OTHER) & _valid(F.col("kind"), F.col("value")))
    known = base.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("known"))
    words = placed.filter(F.col("kind") == OTHER).join(known, "row", "left")
    inside = F.exists(F.coalesce("known", F.array().cast("array<struct<start:bigint,end:bigint>>")), lambda k: (k["start"] < F.col("end")) & (k["end"] > F.col("start")))
    seeds = base.withColumn("seed", F.lit(True))
    found = discover(seeds.unionByName(words.filter(~inside).drop("known").withColumn("seed", F.lit(False))))
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    spans = base.drop("before").unionByName(found).withColumn("s", F.struct("start", rank.alias("rank"), "kind", "end", "value"))
    per_row = spans.groupBy("row").agg(F.array_sort(F.collect_list("s")).alias("spans"))
    empty = F.array().cast("array<struct<start:bigint,rank:bigint,kind:string,end:bigint,value:string>>")
    joined = rows.join(per_row, "row", "left").select("doc_id", F.coalesce("spans", empty).alias("spans"))
    return joined.withColumn("base", F.filter("spans", lambda s: s["kind"] != OTHER))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: counts of each fixed kind, a digest of their spans, and all spans as text."""
    found = find_personal_data(table(spark, tables_dir, "documents"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in PATTERNS], F.sha2(text("base"), 256).alias("base_sha256"), text("spans").alias("spans"))
