"""Chat conversations as training text, with typed content parts.

Each turn is a list of parts. A visitor turns text into escaped text, and an
image, a sound or a document into a placeholder, and records where the
attachment stands and how many tokens it will take once expanded. A turn reads

    <|im_start|>role
    content<|im_end|>

Control strings inside texts and roles are escaped so that they can be read
back: `\\` becomes `\\e`, `<|` becomes `<\\p` and, in roles, a line break `\\n`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Placeholder of each kind of attachment.
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
PART = "struct<kind:string,text:string,uri:string,units:double>"
#: Tokens for one unit of each kind: an image patch, a second of sound, a page.
TOKENS_PER_UNIT = {"image": 1.0, "audio": 25.0, "document": 600.0}


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\e")), F.lit("<|"), F.lit("<\\p"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\p"), F.lit("<|")), F.lit("\\e"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """The parts of a turn that is plain text; null is empty."""
    empty = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"), empty.cast("string").alias("uri"), empty.cast("double").alias("units")))


def _visit(part: Column) -> Column:
    out = escape(F.coalesce(part["text"], F.lit("")))
    for kind, mark in PLACEHOLDERS.items():
        out = F.when(part["kind"] == kind, F.lit(mark)).otherwise(out)
    return out


def _tokens(part: Column) -> Column:
    out = F.lit(0)
    for kind, each in TOKENS_PER_UNIT.items():
        out = F.when(part["kind"] == kind, F.ceil(F.greatest(F.coalesce(part["units"], F.lit(1.0)), F.lit(0.0)) * each)).otherwise(out)
    return out.cast("long")


def format_turns(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Format each turn on its own: conv_id, turn, piece, loss_start, loss_chars, attachments.

    `turns` has conv_id, turn, role and parts (an array of `PART`). The loss
    mask covers the content of turns by `loss_role`: `loss_chars` code points
    of `piece` from `loss_start` on. `attachments` lists kind, uri, part and
    the tokens to expand to, in order. Nothing is shuffled here.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("\\n"))
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    seen = F.transform(parts, lambda p, i: F.struct(p["kind"].alias("kind"), p["uri"].alias("uri"), i.alias("part"), _tokens(p).alias("tokens")))
    laid = turns.select("conv_id", "turn", role.alias("r"), F.array_join(F.transform(parts, _visit), "").alias("content"), F.filter(seen, lambda a: a["kind"].isin(*PLACEHOLDERS)).alias("attachments"))
    head = F.concat(F.lit(START), "r", F.lit("\n"))
    return laid.select(
        "conv_id", "turn", F.concat(head, "content", F.lit(END)).alias("piece"), F.length(head).alias("loss_start"),
        F.when(F.col("r") == loss_role, F.length("content")).otherwise(0).alias("loss_chars"), "attachments",
    )


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans, attachments, attachment_tokens.

    Turns go by `turn`, nulls first; ties go by their text, so the result does
    not depend on the order of rows, and repeated rows are repeated turns.
    `loss_spans` has start and length in code points within the turn of that
    number. A conversation is one string, so it must fit in one row.
    """
    pieces = format_turns(turns, loss_role)
    rows = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "piece", "loss_start", "loss_chars", "attachments"))).alias("t"))
    spans = F.transform("t", lambda x, i: F.struct(i.alias("turn"), x["loss_start"].alias("start"), x["loss_chars"].alias("chars")))
    seen = F.flatten(F.transform("t", lambda x, i: F.transform(x["attachments"], lambda a: F.struct(i.alias("turn"), a["part"].alias("part"), a["kind"].alias("kind"), a["uri"].alias("uri"), a["tokens"].alias("tokens")))))
    return rows.select(
        "conv_id", F.array_join("t.piece", "").alias("formatted"), F.filter(spans, lambda s: s["chars"] > 0).alias("loss_spans"), seen.alias("attachments"),
        F.aggregate(seen, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: conv_id, turns (role and text), loss_texts, formatted."""
    pieces = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, 1 << 30)
    cut = formatted.select("conv_id", "formatted", "loss_spans", pieces.alias("p"))
    role = lambda p: unescape(F.replace(F.substring_index(p, "\n", 1), F.lit("\\n"), F.lit("\n")))
    text = lambda p: unescape(p.substr(F.length(F.substring_index(p, "\n", 1)) + 2, F.length(p) - F.length(F.substring_index(p, "\n", 1)) - 1 - len(END)))
    under = lambda s: unescape(F.col("p")[s["turn"]].substr(s["start"] - len(START) + 1, s["chars"]))
    return cut.select(
        "conv_id", F.transform("p", lambda p: F.struct(role(p).alias("role"), text(p).alias("text"))).alias("turns"), F.transform("loss_spans", under).alias("loss_texts"), "formatted"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text turns (conv_id, turn, role, text), read them back and return digests of what was read.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break
    per turn), loss_chars, loss_sha256 (all text under the loss mask) and
    formatted_chars.
    """
    read = read_conversations(format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
