"""Table constraints checked on DataFrames before anything is written.

Parquet tables accept nulls in NOT NULL columns and have no primary keys, so
each rule is an aggregate over the staged frame. Each check returns a small
report DataFrame; the ``enforce_*`` wrappers raise when a rule failed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """A staged table breaks a declared constraint; nothing was written."""

    def __init__(self, rules: Sequence[str]):
        self.rules = list(rules)
        super().__init__("constraint violated: " + "; ".join(self.rules))


def null_counts(df: DataFrame, columns: Sequence[str], table_name: str = "") -> DataFrame:
    """One row per required column: ``(table_name, column_name, null_count, passed)``.

    A single aggregate pass over ``df`` counts every column at once. NaN and
    zero are values, not nulls.
    """
    if not columns:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, null_count bigint, passed boolean"
        )
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = agg.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_count")) for c in columns]
            )
        )
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "null_count",
        (F.col("null_count") == 0).alias("passed"),
    )


def failed_rules(report: DataFrame, describe: Column) -> list[str]:
    """Descriptions of the failed rows of a small report frame."""
    return [r[0] for r in report.filter(~F.col("passed")).select(describe).collect()]


def enforce_not_null(df: DataFrame, columns: Sequence[str], table_name: str = "") -> DataFrame:
    """Raise :class:`ConstraintViolation` when a required column holds a null.

    Returns the report (one row per column) when every rule passes.
    """
    report = null_counts(df, columns, table_name)
    bad = failed_rules(
        report,
        F.concat(F.lit(f"{table_name}." if table_name else ""), "column_name", F.lit(" has "), "null_count", F.lit(" nulls")),
    )
    if bad:
        raise ConstraintViolation(bad)
    return report


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are null (in any key column) or repeated, with their row counts.

    One aggregate on the key; rows with a null key part are grouped as they are.
    """
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.filter(any_null | (F.col("row_count") > 1))


def enforce_primary_key(df: DataFrame, keys: Sequence[str], table_name: str = "") -> None:
    """Raise :class:`ConstraintViolation` when a key repeats or holds a null."""
    found = key_violations(df, keys).limit(5).collect()
    if found:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in found)
        raise ConstraintViolation([f"{table_name} key {tuple(keys)} null or repeated, e.g. {shown}"])


def length_violations(df: DataFrame, limits: Mapping[str, int], id_col: str | None = None) -> DataFrame:
    """One row per (row, column) whose text is longer than its limit.

    Lengths are counted in Unicode code points, without trimming; a null
    breaks no limit. Columns: the optional ``id_col``, ``column_name``,
    ``length``.
    """
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).alias("length"), F.lit(n).alias("limit"))
        for c, n in limits.items()
    ]
    keep = [F.col(id_col)] if id_col else []
    exploded = df.select(*keep, F.explode(F.array(*entries)).alias("_v"))
    over = exploded.filter(F.col("_v.length") > F.col("_v.limit"))
    return over.select(*keep, F.col("_v.column_name").alias("column_name"), F.col("_v.length").alias("length"))


def enforce_lengths(df: DataFrame, limits: Mapping[str, int], table_name: str = "") -> None:
    """Raise :class:`ConstraintViolation` when a value exceeds its length limit."""
    if not limits:
        return
    found = length_violations(df, limits).groupBy("column_name").agg(F.max("length").alias("longest")).collect()
    if found:
        raise ConstraintViolation(
            [f"{table_name}.{r['column_name']} longer than {limits[r['column_name']]} (found {r['longest']})" for r in found]
        )


def pad_text(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Pad shorter text with trailing spaces to a fixed width, like ``CHAR(n)``."""
    for c, n in widths.items():
        df = df.withColumn(c, F.when(F.length(c) < n, F.rpad(F.col(c), n, " ")).otherwise(F.col(c)))
    return df


def cast_and_pad(df: DataFrame, spec) -> DataFrame:
    """Cast to the declared column types and pad fixed-width text (no checks)."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields if f.name in df.columns]
    return pad_text(df.select(*cols), spec.pad_to)


def conform(df: DataFrame, spec) -> DataFrame:
    """Cast to the declared column types, check lengths, then pad fixed-width text.

    Raises :class:`ConstraintViolation` before anything is written.
    """
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields if f.name in df.columns]
    out = df.select(*cols)
    enforce_lengths(out, spec.max_lengths, spec.name)
    return pad_text(out, spec.pad_to)


CONSTRAINT_REPORT_SCHEMA = "table_name string, rule string, observed bigint, allowed bigint, passed boolean"


def constraint_report(df: DataFrame, spec) -> DataFrame:
    """Every declared constraint of ``spec`` on ``df`` in one aggregate pass.

    Rows ``(table_name, rule, observed, allowed, passed)`` for: nulls in each
    required column, the longest value of each length-limited column, and
    repeated keys (rows minus distinct keys). Reports of several tables can be
    unioned and collected together, so validating a whole warehouse is one job.
    """
    required = [c for c in spec.required if c in df.columns]
    limited = {c: n for c, n in spec.max_lengths.items() if c in df.columns}
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_distinct(F.struct(*spec.key)).alias("_keys")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in required]
    aggs += [F.coalesce(F.max(F.length(c)), F.lit(0)).alias(f"_len_{c}") for c in limited]
    entries = [
        F.struct(
            F.lit(f"unique_key({', '.join(spec.key)})").alias("rule"),
            (F.col("_rows") - F.col("_keys")).cast("bigint").alias("observed"),
            F.lit(0).cast("bigint").alias("allowed"),
        )
    ]
    entries += [
        F.struct(F.lit(f"not_null({c})").alias("rule"), F.col(f"_null_{c}").cast("bigint").alias("observed"),
                 F.lit(0).cast("bigint").alias("allowed"))
        for c in required
    ]
    entries += [
        F.struct(F.lit(f"max_length({c})").alias("rule"), F.col(f"_len_{c}").cast("bigint").alias("observed"),
                 F.lit(n).cast("bigint").alias("allowed"))
        for c, n in limited.items()
    ]
    stacked = df.agg(*aggs).select(F.inline(F.array(*entries)))
    return stacked.select(
        F.lit(spec.name).alias("table_name"), "rule", "observed", "allowed",
        (F.col("observed") <= F.col("allowed")).alias("passed"),
    )
