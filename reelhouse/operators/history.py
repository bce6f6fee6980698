"""Running totals of earlier events, for keys of any size.

A window over one key puts all of its events into one task. A movie that holds
a tenth of all ratings would make that task the whole job, so the events of hot
keys are cut by time first: totals of whole time spans are few rows a key, and a
window inside one span holds only that span's events. The other keys need no
spans, so all events are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def earlier_totals(
    events: DataFrame, keys: Sequence[str], time: str, value: str, count_name: str, sum_name: str, span: int = 3600,
    hot_share: float = 0.001,
) -> DataFrame:
    """Each event with the number and sum of its key's events at strictly smaller times.

    ``time`` is a whole number and ``span`` the length of the time spans in its
    unit, for keys with at least ``hot_share`` of the events. Events of one time
    don't see each other. The first events of a key get count 0 and sum null.
    Events with a null time or a null key are not supported.
    """
    # At most 1 / hot_share keys hold that share each, so this list is small.
    counts = events.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    hot = F.broadcast(counts.filter(F.col("_n") >= events.count() * hot_share).select(*keys, F.lit(True).alias("_hot")))
    spans = F.floor(F.col(time) / F.lit(span))
    spanned = events.join(hot, list(keys), "left").withColumn("_span", F.when(F.col("_hot"), spans).otherwise(0))
    totals = events.join(hot, list(keys)).groupBy(*keys, spans.alias("_span")).agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum"))
    before = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, "_span", F.sum("_n").over(before).alias("_n"), F.sum("_sum").over(before).alias("_sum"))
    within = Window.partitionBy(*keys, "_span").orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    local = spanned.withColumn(count_name, F.count(F.lit(1)).over(within)).withColumn(sum_name, F.sum(value).over(within))
    none = F.lit(0)
    both = F.coalesce(sum_name, "_sum").isNotNull()
    return (
        local.join(totals, [*keys, "_span"], "left")
        .withColumn(sum_name, F.when(both, F.coalesce(sum_name, none) + F.coalesce("_sum", none)))
        .withColumn(count_name, F.col(count_name) + F.coalesce("_n", none))
        .select(*events.columns, count_name, sum_name)
    )
