"""Format conversations as training text, with attachments and a loss mask.

A turn holds typed parts: text, image, audio or document. Parts are visited in order:
text is escaped and appended, any other part leaves a placeholder and a record of what
it refers to and how many tokens it expands to. The template marks each turn, and control
strings inside texts are escaped so that the output can be read back exactly.
All steps are Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each turn is OPEN role MIDDLE content CLOSE.
OPEN, MIDDLE, CLOSE = "<|turn|>", "<|says|>", "<|done|>"
KINDS = ("text", "image", "audio", "document")
PARTS = "array<struct<type:string,text:string,ref:string,tokens:long>>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """A text in which no control string or placeholder can occur: < becomes &l; and & becomes &a;."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&a;")), F.lit("<"), F.lit("&l;"))


def unescaped(text: Column) -> Column:
    """The text before escaping."""
    return F.replace(F.replace(text, F.lit("&l;"), F.lit("<")), F.lit("&a;"), F.lit("&"))


def _written(part: Column) -> Column:
    """A part as it stands in the output. Unknown and null types count as text."""
    placeholder = F.concat(F.lit("<|"), part["type"], F.lit("|>"))
    return F.when(part["type"].isin(*KINDS[1:]), placeholder).otherwise(escaped(F.coalesce(part["text"], F.lit(""))))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, parts), where parts is `PARTS`.

    Returns conv_id, n_turns, `formatted`, `loss_ranges` (start and length in code points of
    what assistants say, in order) and `attachments` (turn position, part position, type, ref,
    tokens). Rows go by turn, then role and parts; null turns come first. A null role reads as
    empty; null parts say nothing. Repeated rows are turns of their own. A conversation is one
    output string, so it is gathered in one task.
    """
    content = F.array_join(F.transform(F.coalesce("parts", F.array().cast(PARTS)), _written), "")
    others = F.filter(
        F.transform(F.coalesce("parts", F.array().cast(PARTS)), lambda p, k: F.struct(k.alias("part"), p["type"].alias("type"), p["ref"].alias("ref"), F.coalesce(p["tokens"], F.lit(0)).alias("tokens"))),
        lambda p: p["type"].isin(*KINDS[1:]),
    )
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), content.alias("content"), others.alias("others"))
    held = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    head = lambda t: F.concat(F.lit(OPEN), escaped(t["role"]), F.lit(MIDDLE))
    sizes = F.transform("turns", lambda t: F.struct(F.length(head(t)).alias("head"), F.length(t["content"]).alias("said"), (t["role"] == TRAINED_ROLE).alias("trained")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,length:long>>").alias("ranges"))

    def step(seen: Column, size: Column) -> Column:
        here = F.struct((seen["at"] + size["head"]).alias("start"), size["said"].cast("long").alias("length"))
        ranges = F.when(size["trained"], F.concat(seen["ranges"], F.array(here))).otherwise(seen["ranges"])
        return F.struct((seen["at"] + size["head"] + size["said"] + len(CLOSE)).alias("at"), ranges.alias("ranges"))

    return held.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(head(t), t["content"], F.lit(CLOSE))), "").alias("formatted"),
        F.aggregate(sizes, start, step)["ranges"].alias("loss_ranges"),
        F.flatten(F.transform("turns", lambda t, k: F.transform(t["others"], lambda p: F.struct(k.alias("turn"), p["part"].alias("part"), p["type"].alias("type"), p["ref"].alias("ref"), p["tokens"].alias("tokens"))))).alias("attachments"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Add `turns` (role and text) and `loss_texts`, both recovered from the formatted text alone and its loss ranges.

    Placeholders stay in the text where attachments stood.
    """
    pieces = F.filter(F.split("formatted", F.lit(r"\Q" + OPEN + r"\E")), lambda p: p != "")
    parsed = F.transform(
        pieces, lambda p: F.struct(
            unescaped(F.substring_index(p, MIDDLE, 1)).alias("role"),
            unescaped(F.replace(F.substring_index(p, MIDDLE, -1), F.lit(CLOSE), F.lit(""))).alias("text"),
        )
    )
    under_loss = F.transform("loss_ranges", lambda r: unescaped(F.substring("formatted", (r["start"] + 1).cast("int"), r["length"].cast("int"))))
    return formatted.withColumns({"turns": parsed, "loss_texts": under_loss})


def text_turns(rows: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) with the text as a single part; a null text is empty."""
    part = F.struct(F.lit("text").alias("type"), F.coalesce("text", F.lit("")).alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("long").alias("tokens"))
    return rows.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def conversation_digest(rows: DataFrame) -> DataFrame:
    """Format all conversations of text rows, read them back, and digest what was read."""
    back = read_back(format_conversations(text_turns(rows)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
