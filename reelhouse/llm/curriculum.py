"""Mixing sources to target weights, with shares that change while training goes on.

Every source has a weight and a schedule: how its share changes from the start
of training (0) to its end (1). The integral of the schedule tells how many of
the source's words are wanted by any moment. Documents of a source queue up in
a fixed random order, and each is read at the moment when the words wanted
reach its place in the queue: the integral, inverted. Sorting all documents by
that moment gives the training order.

A source wanted for more words than it has starts its queue again, and the last
document of a source is read only up to the word that reaches its target, so
targets are met to the word. The queue order comes from a hash of id and text;
running again gives the same mix. Places in a queue are found from sums over
groups of about as many documents as there are groups, so no source, however
large, is sorted in one task.

Null texts have no words and are never taken. Documents without a source form a
source of their own, after all others. Repeated rows are documents of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.labelled import read_table
from reelhouse.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]++"
# Weights of sources in order of their names, and for each the share at the start and the end of training.
WEIGHTS = [5.0, 2.0, 1.0]
SCHEDULES = [(1.5, 0.5), (1.0, 1.0), (0.25, 1.75)]


def word_count(text: Column) -> Column:
    """Runs of characters other than spaces, tabs and line ends; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _repeating(values: Sequence[Column], position: Column) -> Column:
    return F.element_at(F.array(*values), (position % len(values) + 1).cast("int"))


def source_weights(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, schedules: Sequence[tuple[float, float]] = SCHEDULES) -> DataFrame:
    """Give each row of ``sizes`` (one for each source) a weight and a schedule, repeating in order of ``key``."""
    place = F.row_number().over(Window.orderBy("key")) - 1
    return sizes.withColumn("place", place).select(
        *sizes.columns,
        _repeating([F.lit(float(w)) for w in weights], F.col("place")).alias("weight"),
        _repeating([F.lit(float(a)) for a, _ in schedules], F.col("place")).alias("early"),
        _repeating([F.lit(float(b)) for _, b in schedules], F.col("place")).alias("late"),
    )


def source_targets(sources: DataFrame, volume: float, max_repeats: float) -> DataFrame:
    """Add ``target``: each source's part of ``volume`` times all words, by ``weight``.

    No target exceeds ``max_repeats`` times the source's ``source_size``; what
    that takes away goes to the others by weight. Sources reach their limit in
    order of limit over weight. With the first of them at their limits, a unit
    of weight gets ``rate`` words; that rate grows as long as sources belong
    there and falls after, so the largest is the right one.
    """
    limit = max_repeats * F.col("source_size")
    order = Window.orderBy(F.when(F.col("weight") > 0, limit / F.col("weight")).asc_nulls_last(), "key")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = volume * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight = F.sum("weight").over(onward)
    rated = sources.withColumn("rate", F.when(weight > 0, left / weight))
    target = F.least(limit, F.coalesce(F.max("rate").over(Window.partitionBy()), F.lit(0.0)) * F.col("weight"))
    return rated.withColumn("target", F.greatest(target, F.lit(0.0))).drop("rate")


def moment(wanted: Column, early: Column, late: Column) -> Column:
    """When a source has read the part ``wanted`` (0 to 1) of its target.

    The share runs in a line from ``early`` to ``late``, so the words read by
    the moment t are (early t + (late - early) t² / 2) over the same at t = 1.
    """
    area = wanted * (early + late) / 2
    root = F.sqrt(F.greatest(early * early + 2 * (late - early) * area, F.lit(0.0)))
    return F.when(early + root > 0, F.least(2 * area / (early + root), F.lit(1.0))).otherwise(F.lit(0.0))


def mix(documents: DataFrame, volume: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """One row for each document: its sizes, its source's target, the words taken, and when each pass reads it.

    ``readings`` has ``moment`` and ``words`` for each time the document is
    read; all but a source's last reading take the whole text.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "sizes")
    documents.select(
        F.col("doc_id"), F.struct(F.col("source").isNull().alias("unnamed"), F.coalesce("source", F.lit("")).alias("name")).alias("key"),
        word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("turn"),
    ).write.parquet(path)
    sized = spark.read.parquet(path)
    groups = max(1, round(sized.count() ** 0.5))
    sized = sized.withColumn("group", F.pmod(F.xxhash64("turn"), F.lit(groups)))

    blocks = sized.groupBy("key", "group").agg(F.sum("size").alias("words"))
    sources = source_targets(source_weights(blocks.groupBy("key").agg(F.sum("words").alias("source_size"))), volume, max_repeats)
    earlier = Window.partitionBy("key").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("key", "group", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("ahead")).join(sources, "key")

    queue = Window.partitionBy("key", "group").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("within", F.coalesce(F.sum("size").over(queue), F.lit(0))).join(blocks, ["key", "group"])
    start = F.col("ahead") + F.col("within")
    wanted = F.round("target").cast("long")

    def reading(number: Column) -> Column:
        at = start + number * F.col("source_size")
        words = F.least(F.greatest(wanted - at, F.lit(0)), F.col("size"))
        return F.struct(moment(at / wanted, F.col("early"), F.col("late")).alias("moment"), words.cast("long").alias("words"))

    passes = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("target") / F.col("source_size")) - 1, F.lit(0)).cast("int"))
    readings = F.filter(F.transform(passes, reading), lambda r: r["words"] > 0)
    return placed.select(
        "doc_id", "size", "source_size", "target", F.when(F.col("size") > 0, readings).otherwise(F.filter(readings, lambda r: F.lit(False))).alias("readings"),
        "turn",
    ).withColumn("taken", F.aggregate("readings", F.lit(0).cast("long"), lambda total, r: total + r["words"]))


def training_order(mixed: DataFrame) -> DataFrame:
    """``doc_id, moment, words`` for every reading, sorted by the moment."""
    return mixed.select("doc_id", "turn", F.inline("readings")).orderBy("moment", "turn").drop("turn")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the mix takes of every document, in order of their first reading; documents left out come last."""
    mixed = mix(read_table(spark, source_dir, "documents"))
    first = F.get("readings", F.lit(0))["moment"]
    return mixed.withColumn("first_moment", first).orderBy(F.col("first_moment").asc_nulls_last(), "turn").select(
        F.col("doc_id").cast("long").alias("doc_id"), "size", "source_size", "target", "taken", "first_moment"
    )
