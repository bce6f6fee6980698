"""CSV scans: declared schema, all-text, or inferred.

Readers use RFC 4180 quoting by default (a quote inside a quoted field is doubled),
so commas, quotes and line breaks inside fields survive. Files that may hold
quoted line breaks are read with ``multiLine``, which reads each file whole;
files without them stay splittable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.parsing import parse_typed

RFC4180_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# How a file quotes its fields. ``spark`` is Spark's own default, where a
# backslash escapes a quote and every line ends a record.
DIALECTS = {"rfc4180": RFC4180_OPTIONS, "spark": {"header": "true", "mode": "PERMISSIVE"}}


def _reader(spark: SparkSession, multiline: bool, dialect: str = "rfc4180"):
    reader = spark.read.options(**DIALECTS[dialect])
    if multiline and dialect != "spark":
        reader = reader.option("multiLine", "true")
    return reader


def read_csv_declared(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    multiline: bool = True,
    special_floats: bool = False,
    dialect: str = "rfc4180",
) -> DataFrame:
    """Read a headed CSV with a declared schema.

    Fields bind by position and header names are ignored. Every field is
    first read as text and then parsed by the strict rules of
    :func:`reelhouse.functions.parsing.parse_typed`, so a bad field becomes
    null and never drops or shifts its row. Short rows are padded with nulls
    and long rows cut. ``special_floats`` also accepts ``NaN`` and
    ``Infinity`` in floating-point columns. With ``dialect="spark"`` a doubled
    quote or a quoted line break breaks its record, as in loads that never set
    quoting; use it only to reproduce their rows.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = _reader(spark, multiline, dialect).option("enforceSchema", "true").schema(text_schema).csv(path)
    return raw.select(*[parse_typed(F.col(f.name), f.dataType, special_floats).alias(f.name) for f in schema.fields])


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a headed CSV with every column as text, named by its header."""
    return _reader(spark, multiline).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, multiline: bool = True, sampling_ratio: float = 1.0) -> DataFrame:
    """Read a headed CSV with column types inferred from the values (exploration).

    Inference costs an extra pass over the data (or a sample of it when
    ``sampling_ratio`` < 1); production loads use :func:`read_csv_declared`.
    """
    return (
        _reader(spark, multiline)
        .option("inferSchema", "true")
        .option("samplingRatio", str(sampling_ratio))
        .csv(path)
    )
