"""Training text of conversations rebuilt from their event logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|turn|>", "<|end|>"
#: Control strings of this template and of common others, without their first letter.
CONTROL = r"(?:\|turn\|>|\|end\|>|s>|/s>|\|im_start\|>|\|im_end\|>|\|endoftext\|>|INST\]|/INST\])"


def escape(text: Column) -> Column:
    """Put one backslash after the first letter of each control string; more are added to those there."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo escape exactly."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL})", "$1$2$3")


def messages(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text): final messages of a log.

    Events have conv_id, seq, message, role, kind and text. In order of seq, a
    delta adds its text to its message; an edit replaces it; a regeneration
    drops it, and later deltas write it anew. Null texts add nothing; events with
    equal seq are taken in order of kind and text.
    """
    parts = events.groupBy("conv_id", "message").agg(
        F.max(F.when(F.col("kind") != "delta", F.col("seq"))).alias("reset"),
        F.first("role", ignorenulls=True).alias("role"),
        F.array_sort(F.collect_list(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text")))).alias("parts"),
    )
    live = F.filter("parts", lambda p: F.col("reset").isNull() | (p["seq"] >= F.col("reset")))
    return parts.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"), F.array_join(F.transform(live, lambda p: p["text"]), "").alias("text"))


def render(final: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss): one text for each conversation.

    ``loss`` lists start and length, in code points, of what the model is to
    learn: the escaped text of each assistant message.
    """
    turn = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit("\n"), escape(F.col("text")), F.lit(CLOSE))
    body = F.length(escape(F.col("text")))
    turns = final.select("conv_id", F.struct("message", turn.alias("turn"), body.alias("body"), (F.col("role") == "assistant").alias("learn")).alias("t"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("ts"))
    spans = F.expr(f"""aggregate(ts, struct(0L as at, cast(array() as array<struct<start:bigint,length:bigint>>) as spans),
        (s, t) -> struct(s.at + length(t.turn) as at, if(t.learn, concat(s.spans, array(struct(
            s.at + length(t.turn) - {len(CLOSE)} - t.body as start, cast(t.body as bigint) as length))), s.spans) as spans),
        s -> s.spans)""")
    return grouped.select("conv_id", F.array_join(F.transform("ts", lambda t: t["turn"]), "").alias("formatted"), spans.alias("loss"))


def digest(rendered: DataFrame) -> DataFrame:
    """Counts and digests of each conversation, read back from its formatted text."""
    marked = F.split(F.substring("formatted", len(OPEN) + 1, 2**31 - 1), r"<\|end\|>(?:<\|turn\|>|$)")
    turns = F.transform(F.slice(marked, 1, F.size(marked) - 1), lambda t: F.concat(unescape(t), F.lit("\n")))
    learned = F.array_join(F.transform("loss", lambda s: unescape(F.substring("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    read = rendered.select("conv_id", turns.alias("turns"), learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
