"""Secrets in texts, told apart by how many owners use them.

Assignments to names like ``password``, access keys and long hexadecimal
strings are found by their form, and so are other long random-looking strings.
The form does not tell a live credential from one that was copied out of a
manual. Its spread does: hashes of all candidates are counted over the corpus by
the different sources that hold them. What many sources share is a published
example; what one or two hold belongs to an owner and looks live. Random-looking
strings are reported only if they look live.

Everything runs as DataFrame functions, and only hashes of candidates are
compared. Null texts count as empty; a null source counts as one source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import spans
from reelhouse.llm.labelled import read_table
from reelhouse.session import checkpoint_root

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]++"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
RANDOM = r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+"
KINDS = ["assign", "access", "hex"]


def _base(text: Column) -> Column:
    """Spans found by form, by place and then by kind."""
    value = lambda v: F.regexp_extract(v, ASSIGNED, 1)
    found = [
        spans.matches(text, ASSIGNED, "assign", lambda v: F.length(value(v)) >= 6, text.rlike("[:=]")),
        spans.matches(text, ACCESS, "access", lambda v: F.length(v) >= 20, text.contains("AKIA")),
        spans.matches(text, HEX, "hex", lambda v: F.lit(True), F.lit(True)),
    ]
    # No two kinds share the pair of start and number, so the spans sort by it alone.
    ranked = [
        F.transform(f, lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("number"), s.alias("span")))
        for number, f in enumerate(found)
    ]
    return F.transform(F.array_sort(F.concat(*ranked)), lambda r: r["span"])


def _random(text: Column) -> Column:
    """Long strings that mix capitals, small letters and digits."""
    mixed = lambda v: v.rlike("[A-Z]") & v.rlike("[a-z]") & v.rlike("[0-9].*[0-9].*[0-9]")
    return spans.matches(text, RANDOM, "random", mixed, F.lit(True))


def find_secrets(documents: DataFrame, shared_by: int = 3) -> DataFrame:
    """``doc_id``, ``base`` and ``added`` spans, and how many of them look live, for every row.

    Reads ``doc_id``, ``source`` and ``text``. A secret that ``shared_by`` or more
    sources hold is an example. An assignment is judged by its value, so the same
    secret counts together however it is written down.
    """
    checkpoint_root(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    found = documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("source"), _base(text).alias("base"), _random(text).alias("random"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    secret = F.when(F.col("s.kind") == "assign", F.regexp_extract("s.value", ASSIGNED, 1)).otherwise(F.col("s.value"))
    candidates = found.select("row", "source", F.explode(F.concat("base", "random")).alias("s")).select(
        "row", "source", "s", F.xxhash64(secret).alias("secret")
    )
    owners = candidates.select("secret", "source").distinct().groupBy("secret").agg(F.count(F.lit(1)).alias("owners"))
    live = candidates.join(owners.filter(F.col("owners") < shared_by), "secret")
    judged = live.groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(F.col("s.kind") == "random", F.col("s")))).alias("added"),
        F.count_distinct("secret").alias("n_live"),
    )
    return found.join(judged, "row", "left").select(
        "doc_id", "base", F.coalesce("added", F.array().cast(f"array<{spans.SPAN}>")).alias("added"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
    )


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold secrets, where, and how many of them look live."""
    found = find_secrets(read_table(spark, source_dir, "documents"))
    return found.select(
        "doc_id",
        *[spans.count(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(spans.write(F.col("base")), 256).alias("base_sha256"),
        spans.write(F.concat("base", "added")).alias("spans"),
        "n_live",
    )
