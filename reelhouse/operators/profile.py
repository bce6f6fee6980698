"""Profiling operators: counts, cardinalities, null counts, schema, previews.

Every profile of a table is one aggregate pass producing one wide row, which
is then unpivoted into one row per column (``stack``), so wide tables cost a
single scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.session import new_work_dir

WHOLE_NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
# A bitmap takes 4 KB, as many bytes as 512 long values.
VALUES_PER_BITMAP = 512


def row_count(df: DataFrame) -> DataFrame:
    """``(row_count)`` as a one-row frame."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def count_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows meeting a predicate, as a one-row frame ``(row_count)``."""
    return df.agg(F.count_if(predicate).alias("row_count"))


def _nan_as_null(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    col = F.col(f"`{c}`")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(col), col)
    return col


def _unpivot(wide: DataFrame, columns: Sequence[str], value_name: str) -> DataFrame:
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias(value_name)) for c in columns]
    return wide.select(F.inline(F.array(*entries)))


def long_form(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to ``(column_name, value)`` with every value as text.

    Floating-point NaN becomes null and -0.0 becomes 0.0 first, so equal
    values have equal text.
    """
    entries = []
    for c in columns:
        col = _nan_as_null(df, c)
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            col = F.when(col == 0, F.lit(0.0)).otherwise(col)
        entries.append(F.struct(F.lit(c).alias("column_name"), col.cast("string").alias("value")))
    return df.select(F.inline(F.array(*entries)))


def dense_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """The whole-number columns whose values lie so close together that a bitmap is smaller than their list."""
    if not columns:
        return []
    sketches = [
        F.struct(F.approx_count_distinct(c).alias("values"), F.approx_count_distinct(F.bitmap_bucket_number(c)).alias("buckets")).alias(f"c{i}")
        for i, c in enumerate(F.col(f"`{c}`").cast("bigint") for c in columns)
    ]
    found = df.agg(*sketches).first()
    return [c for c, f in zip(columns, found, strict=True) if f["values"] >= VALUES_PER_BITMAP * f["buckets"] > 0]


def bitmap_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact distinct counts of whole-number columns: ``(column_name, distinct_count)``.

    Each task marks the values it sees in one bitmap of 4 KB for each 32,768
    neighbouring numbers, so only bitmaps are shuffled, never values. A column
    without a value has count 0.
    """
    entries = []
    for c in columns:
        value = F.col(f"`{c}`").cast("bigint")
        entries.append(F.struct(F.lit(c).alias("column_name"), F.bitmap_bucket_number(value).alias("bucket"), F.bitmap_bit_position(value).alias("bit")))
    marks = df.select(F.inline(F.array(*entries))).groupBy("column_name", "bucket").agg(
        F.bitmap_count(F.bitmap_construct_agg("bit")).alias("marked")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    counts = marks.filter("bucket IS NOT NULL").groupBy("column_name").agg(F.sum("marked").alias("distinct_count"))
    return names.join(counts, "column_name", "left").select("column_name", F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"))


def column_cardinality(df: DataFrame, columns: Sequence[str] | None = None, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct non-null values per column: ``(column_name, distinct_count)``.

    Floating-point NaN counts as missing and -0.0 equals 0.0. The exact version
    marks the values of densely filled whole-number columns in bitmaps
    (:func:`bitmap_cardinality`) and counts the others with one aggregate, which
    expands each row once per column. ``approximate=True`` unpivots the
    table and keeps one HyperLogLog++ sketch (relative standard deviation
    ``rsd``) per column and task, grouped by column name, so the state per
    group stays small however wide the table is.
    """
    columns = list(columns or df.columns)
    if approximate:
        sketches = long_form(df, columns).groupBy("column_name").agg(
            F.approx_count_distinct("value", rsd).alias("distinct_count")
        )
        found = {r["column_name"]: r["distinct_count"] for r in sketches.collect()}
        rows = [(c, int(found.get(c, 0))) for c in columns]
        return df.sparkSession.createDataFrame(rows, "column_name string, distinct_count bigint")
    dense = dense_columns(df, [c for c in columns if isinstance(df.schema[c].dataType, WHOLE_NUMBERS)])
    others = [c for c in columns if c not in dense]
    aggs = [F.count_distinct(_nan_as_null(df, c)).alias(c) for c in others]
    counts = [_unpivot(df.agg(*aggs), others, "distinct_count")] if others else []
    return reduce(DataFrame.unionByName, counts + ([bitmap_cardinality(df, dense)] if dense else []))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, row_count, null_count)`` for every column.

    Only real nulls count; NaN, empty text and junk text are values.
    """
    columns = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in columns])
    entries = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("__rows").cast("bigint").alias("row_count"),
            F.col(f"`{c}`").cast("bigint").alias("null_count"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*entries)))


def describe_schema(spark: SparkSession, df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, position, column_name, data_type, nullable)`` of a stored table."""
    rows = [
        (table_name, i + 1, f.name, f.dataType.simpleString(), bool(f.nullable)) for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean"
    )


def preview_rows(df: DataFrame, order: Sequence[str | Column], n: int) -> DataFrame:
    """The first ``n`` rows in an explicit order (a top-n, not the whole sort)."""
    return df.orderBy(*order).limit(n)


def value_at(df: DataFrame, order: Sequence[str | Column], column: str, position: int, near: int = 10_000) -> DataFrame:
    """One column's value at a 0-based row position in an explicit order.

    A position below ``near`` is a small top-n. Any other is found by counting:
    rows are stored in ranges of the order, the ranges' sizes tell which of them
    holds the position, and only that one is read and sorted.
    """
    if position < near:
        return df.orderBy(*order).offset(position).limit(1).select(column)
    spark = df.sparkSession
    part, path = "_range" + "_" * max(map(len, df.columns)), new_work_dir(spark, "ranges")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(ranges, *order).withColumn(part, F.spark_partition_id()).write.partitionBy(part).parquet(path)
    stored = spark.read.schema(T.StructType([*df.schema.fields, T.StructField(part, T.IntegerType())])).parquet(path)
    sizes, before = {r[0]: r[1] for r in stored.groupBy(part).count().collect()}, 0
    for number in sorted(sizes):
        if position < before + sizes[number]:
            return stored.filter(F.col(part) == number).orderBy(*order).offset(position - before).limit(1).select(column)
        before += sizes[number]
    return df.select(column).limit(0)
