"""Data-quality rules evaluated before a warehouse is published.

A rule is an aggregate Column plus a pass condition. All rules of one table
are evaluated in one aggregate pass, every rule is reported, and
:func:`quality_gate` raises only after the full report exists.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class QualityCheckFailed(ValueError):
    """At least one quality rule failed; the report names every failed rule."""

    def __init__(self, failed: Sequence[str]):
        self.failed = list(failed)
        super().__init__("quality check failed: " + "; ".join(self.failed))


@dataclass(frozen=True)
class Rule:
    table: str
    name: str
    observed: Column  # an aggregate over the table
    passes: str  # "at_least_one" or "zero"

    def passed(self, value: int | None) -> bool:
        if value is None:
            return False
        return value >= 1 if self.passes == "at_least_one" else value == 0


def not_empty(table: str) -> Rule:
    """The table holds at least one row (a single row passes)."""
    return Rule(table, "not_empty", F.count(F.lit(1)), "at_least_one")


def no_null(table: str, column: str, name: str = "no_null_key") -> Rule:
    """The column holds no null."""
    return Rule(table, name, F.count_if(F.col(column).isNull()), "zero")


# The warehouse's rules: every table holds rows; four key columns hold no null.
WAREHOUSE_TABLE_NAMES = ("ratings", "movies", "genre", "movie_genre", "date", "cpi")
WAREHOUSE_NULL_KEYS = (("movies", "movie_id"), ("genre", "genre_id"), ("date", "release_date"), ("cpi", "date_cd"))


def warehouse_rules() -> list[Rule]:
    return [not_empty(t) for t in WAREHOUSE_TABLE_NAMES] + [no_null(t, c) for t, c in WAREHOUSE_NULL_KEYS]


REPORT_SCHEMA = "table_name string, rule string, observed bigint, passed boolean"


def _table_rules(table: str, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    wide = df.agg(*[r.observed.alias(f"r{i}") for i, r in enumerate(rules)])
    entries = []
    for i, r in enumerate(rules):
        v = F.col(f"r{i}").cast("bigint")
        ok = v >= 1 if r.passes == "at_least_one" else v == 0
        entries.append(
            F.struct(F.lit(table).alias("table_name"), F.lit(r.name).alias("rule"), v.alias("observed"),
                     F.coalesce(ok, F.lit(False)).alias("passed"))
        )
    return wide.select(F.inline(F.array(*entries)))


def quality_report(spark: SparkSession, tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Evaluate every rule into a small, materialised report.

    Each table's rules are one aggregate; the tables' aggregates are unioned
    and collected together, so the whole report is a single job.
    """
    parts = []
    for table in dict.fromkeys(r.table for r in rules):
        parts.append(_table_rules(table, tables[table], [r for r in rules if r.table == table]))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return spark.createDataFrame([tuple(r) for r in union.collect()], REPORT_SCHEMA)


def quality_gate(spark: SparkSession, tables: Mapping[str, DataFrame], rules: Sequence[Rule] | None = None) -> DataFrame:
    """Report every rule, then raise :class:`QualityCheckFailed` if any failed."""
    report = quality_report(spark, tables, rules if rules is not None else warehouse_rules())
    failed = [f"{r['table_name']}.{r['rule']} observed {r['observed']}" for r in report.collect() if not r["passed"]]
    if failed:
        raise QualityCheckFailed(failed)
    return report
