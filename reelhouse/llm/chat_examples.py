"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context, and only its reply is trained on. A conversation that does not end with
an assistant turn gives one more example without a reply, so no turn is lost.

Markers separate turns, roles and texts. A text may hold the same characters; a
backslash then keeps them apart, and reading an example back restores every text
exactly. Turns with equal numbers are ordered by role and text; null roles and
texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Text in which no marker can begin."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.when(text.contains("\\"), F.regexp_replace(text, r"(?s)\\(.)", "$1")).otherwise(text)


def expand(conversations: DataFrame) -> DataFrame:
    """One row per example of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``formatted`` is the whole example, ``loss_start`` and ``loss_end`` bound the
    characters to train on, ``example`` numbers the last turn it holds and
    ``complete`` marks the example with all turns.
    """
    empty = lambda name: F.coalesce(name, F.lit("")).alias(name)
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", empty("role"), empty("text")))).alias("turns"))
    written = turns.select(
        "conv_id",
        F.transform("turns", lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(SAYS), escape(t["text"]), F.lit(END))).alias("parts"),
        F.transform("turns", lambda t: t["role"] == TRAINED_ROLE).alias("trained"),
        F.transform("turns", lambda t: F.length(escape(t["text"]))).alias("lengths"),
        F.size("turns").alias("n"),
    )
    ends = F.filter(F.sequence(F.lit(1), F.col("n")), lambda i: F.get("trained", i - 1) | (i == F.col("n")))
    examples = written.select("*", F.explode(ends).alias("example")).select(
        "conv_id", "example", F.array_join(F.slice("parts", F.lit(1), F.col("example")), "").alias("formatted"),
        F.when(F.get("trained", F.col("example") - 1), F.get("lengths", F.col("example") - 1)).otherwise(0).alias("loss"),
        (F.col("example") == F.col("n")).alias("complete"),
    )
    end = F.length("formatted") - len(END)
    return examples.select(
        "conv_id", "example", "formatted", (end - F.col("loss")).alias("loss_start"), end.alias("loss_end"), "complete"
    )


def trained_text(formatted: Column, start: Column, end: Column) -> Column:
    """The reply under the loss mask as it was said."""
    return unescape(F.substring(formatted, start + 1, end - start))


def read_turns(formatted: Column) -> Column:
    """The turns of an example as ``array<struct<role, text>>``."""
    whole = F.filter(F.split(formatted, r"<\|end\|>"), lambda part: part != "")
    sides = F.transform(whole, lambda part: F.split(F.substring(part, F.lit(len(TURN) + 1), F.length(part)), r"<\|says\|>"))
    return F.transform(sides, lambda s: F.struct(unescape(F.get(s, F.lit(0))).alias("role"), unescape(F.get(s, F.lit(1))).alias("text")))


def summarise(examples: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples: turns, trained text and size, with digests."""
    said = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    each = examples.select(
        "conv_id", "example", F.length("formatted").cast("long").alias("size"),
        trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_end")).alias("reply"),
        F.when(F.col("complete"), F.struct(F.size(read_turns(F.col("formatted"))).cast("long").alias("n"), F.sha2(said, 256).alias("digest"))).alias("all"),
    )
    totals = each.groupBy("conv_id").agg(
        F.max("all").alias("all"), F.array_sort(F.collect_list(F.struct("example", "reply"))).alias("replies"), F.sum("size").alias("size")
    ).withColumn("loss", F.array_join("replies.reply", ""))
    return totals.select(
        "conv_id", F.col("all.n").alias("n_turns"), F.col("all.digest").alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.col("size").alias("formatted_chars"),
    )
