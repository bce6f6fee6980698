"""Bounded-memory frequency sketch: Misra-Gries heavy hitters.

Each task keeps at most ``k`` counters while it streams its Arrow batches.
The per-task summaries (``k`` rows each) are summed per value with one
aggregation, checkpointed, and cut back to ``k`` counters by subtracting the
(k+1)-th largest sum; only those ``k + 1`` sums reach the driver. Every
estimate is a lower bound that misses the true count by at most
``N / (k + 1)`` (mergeable summaries, Agarwal et al., PODS 2012).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.session import checkpoint_root


def _summarise(key: str, k: int):
    def summarise(batches):
        counters = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            counts = pdf[key].value_counts(dropna=True).astype("int64")
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = int(counters.nlargest(k + 1).iloc[-1])
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({key: counters.index.astype("int64"), "count": counters.values.astype("int64")})
        out["rows"] = 0
        yield pd.concat([out, pd.DataFrame({key: [None], "count": [0], "rows": [rows]})], ignore_index=True)

    return summarise


def misra_gries(df: DataFrame, key: str, k: int) -> tuple[DataFrame, int]:
    """Approximate counts of the most frequent values of an integer ``key``.

    Returns ``(summary, n)``: ``summary`` holds ``key`` and ``approx_count``
    for at most ``k`` values, and ``n`` is the number of rows read. Each
    ``approx_count`` is at most the true count and at least the true count
    minus ``n / (k + 1)``.
    """
    schema = T.StructType(
        [T.StructField(key, T.LongType()), T.StructField("count", T.LongType()), T.StructField("rows", T.LongType())]
    )
    parts = df.select(F.col(key).cast("long").alias(key)).mapInPandas(_summarise(key, k), schema)
    checkpoint_root(df.sparkSession)
    merged = parts.groupBy(key).agg(F.sum("count").alias("count"), F.sum("rows").alias("rows")).checkpoint()
    n = int(merged.filter(F.col(key).isNull()).agg(F.sum("rows")).first()[0] or 0)
    counters = merged.filter(F.col(key).isNotNull()).select(key, "count")
    top = counters.orderBy(F.desc("count")).limit(k + 1).collect()
    cut = int(top[k]["count"]) if len(top) > k else 0
    summary = counters.filter(F.col("count") > cut).select(key, (F.col("count") - F.lit(cut)).alias("approx_count"))
    return summary, n


def heavy_hitters(df: DataFrame, key: str, share: float, error_share: float) -> DataFrame:
    """Values holding at least ``share`` of all rows, with counts within ``error_share`` of N.

    Every value at or above ``share`` is reported; no value below
    ``share - error_share`` is.
    """
    k = int(1.0 / error_share) * 2
    summary, n = misra_gries(df, key, k)
    threshold = share * n - n / (k + 1)
    return summary.filter(F.col("approx_count") >= F.lit(threshold))
