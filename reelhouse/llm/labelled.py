"""Reading document tables and drawing bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id's decimal text, modulo ``folds``; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds, F.lit(0)).cast("int")


def label_sample(labels: DataFrame, label: str, max_rows: int, keep: Column | None = None) -> DataFrame:
    """At most ``max_rows`` rows ``(doc_id, label)`` with distinct ids, chosen by a hash of the id.

    Rows without an id or label are left out; of several labels for one id the
    largest counts. ``keep`` restricts the rows, for example to training folds.
    """
    rows = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    if keep is not None:
        rows = rows.filter(keep)
    rows = rows.groupBy("doc_id").agg(F.max("label").alias("label"))
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
