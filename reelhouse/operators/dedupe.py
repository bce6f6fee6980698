"""De-duplication with a total order, so the surviving row never depends on
partitioning or task timing.

All three operators are aggregations (partial aggregation on the map side,
then one shuffle on the key), never a window over the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove identical rows."""
    return df.distinct()


def keep_max_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep, for each key, the row whose ``order`` tuple is largest.

    ``order`` is compared left to right; null sorts below every value and NaN
    above every number. Ties on the whole tuple mean the rows are identical in
    those columns, so the result is deterministic when ``order`` plus ``keys``
    covers every kept column.
    """
    keys = list(keys)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in df.columns if c not in keys]
    names = [f"_o{i}" for i in range(len(order_cols))]
    best = F.max(F.struct(*[oc.alias(n) for oc, n in zip(order_cols, names)], *[F.col(c) for c in rest]))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])


def keep_min_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep, for each key, the row whose ``order`` tuple is smallest (see above)."""
    keys = list(keys)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in df.columns if c not in keys]
    names = [f"_o{i}" for i in range(len(order_cols))]
    best = F.min(F.struct(*[oc.alias(n) for oc, n in zip(order_cols, names)], *[F.col(c) for c in rest]))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] | None = None) -> DataFrame:
    """Keep one row per key: the smallest by ``order`` (default: all other columns)."""
    rest = [c for c in df.columns if c not in keys]
    return keep_min_per_key(df, keys, list(order) if order is not None else rest)
