"""Readers for the three raw exports, whether they arrive as CSV or Parquet.

A folder of exports holds ``ratings``, ``movies_metadata`` and
``price_index`` (and optionally the later batches ``rating_updates`` and
``metadata_updates``), each either as ``<name>.parquet`` or ``<name>.csv``.
Metadata and the price index are always read as text and parsed by the rules
in :mod:`reelhouse.functions.parsing`; ratings are read with their declared
numeric schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.schemas import (
    METADATA_NAMES,
    METADATA_TEXT_SCHEMA,
    PRICE_INDEX_TEXT_SCHEMA,
    RATINGS_SCHEMA,
)
from reelhouse.sources.csv import read_csv_declared
from reelhouse.sources.filesystem import FileSystem

# Export kinds and the schema each is read with.
EXPORT_SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "rating_updates": RATINGS_SCHEMA,
    "movies_metadata": METADATA_TEXT_SCHEMA,
    "metadata_updates": METADATA_TEXT_SCHEMA,
    "price_index": PRICE_INDEX_TEXT_SCHEMA,
}

RATINGS_KINDS = ("ratings", "rating_updates")
METADATA_KINDS = ("movies_metadata", "metadata_updates")


def _kind_schema(kind: str):
    if kind in EXPORT_SCHEMAS:
        return EXPORT_SCHEMAS[kind]
    raise ValueError(f"unknown export kind {kind!r}")


def read_export(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read one export file or folder with its declared schema.

    ``kind`` is one of the keys of :data:`EXPORT_SCHEMAS` and picks the schema.
    CSV is read by position (header names ignored) with RFC 4180 quoting;
    metadata CSV may hold quoted line breaks, so it is read whole per file.
    Parquet columns are taken by position as well and cast to the declared
    types.
    """
    schema = _kind_schema(kind)
    if path.rstrip("/").endswith(".csv"):
        return read_csv_declared(
            spark, path, schema, multiline=kind in METADATA_KINDS, special_floats=kind in RATINGS_KINDS
        )
    df = spark.read.parquet(path)
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{path}: expected {len(schema.fields)} columns, found {len(df.columns)}")
    return df.select(
        *[F.col(f"`{src}`").cast(f.dataType).alias(f.name) for src, f in zip(df.columns, schema.fields)]
    )


def export_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_export_table(spark: SparkSession, folder: str, name: str, kind: str | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (or ``.csv`` when no Parquet exists)."""
    kind = kind or name
    path = export_path(folder, name)
    if not FileSystem(spark).exists(path):
        csv_path = export_path(folder, name, "csv")
        if FileSystem(spark).exists(csv_path):
            path = csv_path
    return read_export(spark, path, kind)


def metadata_columns() -> list[str]:
    return list(METADATA_NAMES)
