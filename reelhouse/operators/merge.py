"""Merges of a staged batch into a target table, as pure DataFrame functions.

Parquet tables have no UPDATE or MERGE, so every merge maps ``(target,
stage)`` to the next state of the table, which the warehouse then writes as a
new version. ``=`` never matches null, so keys are compared with plain
equality; staged keys are checked unique and non-null before a merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root


def upsert(target: DataFrame, stage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Type-1 upsert: staged rows replace matched rows whole; new keys are inserted."""
    keys = list(keys)
    kept = target.join(stage.select(*keys), keys, "left_anti")
    return kept.unionByName(stage.select(*target.columns))


def insert_if_absent(target: DataFrame, stage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add staged rows whose key is unseen; never change or delete a target row."""
    keys = list(keys)
    fresh = stage.select(*target.columns).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh)


def changed_rows(target: DataFrame, stage: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Staged rows whose key is new or whose ``columns`` differ from the target's.

    Nulls equal nulls and NaN equals NaN. Without ``columns`` only new keys
    count. The values are compared after the join, so that a target bucketed on
    ``keys`` is read bucket by bucket.
    """
    keys = list(keys)
    held = target.select(*keys, *[F.col(c).alias(f"_held_{c}") for c in columns], F.lit(True).alias("_matched"))
    differs = F.col("_matched").isNull()
    for c in columns:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_held_{c}"))
    return stage.join(held, keys, "left").filter(differs).select(*stage.columns)


def update_from(target: DataFrame, stage: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Overwrite ``columns`` of matched target rows with staged values, even with null.

    Unmatched target rows are unchanged. ``stage`` must hold one row per key,
    or matched target rows would multiply.
    """
    keys = list(keys)
    s = stage.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_matched", F.lit(True))
    joined = target.join(s, keys, "left")
    out = [
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in target.columns
    ]
    return joined.select(*out)


def number_in_key_order(
    keys_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    start: int = 0,
    partitions: int | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Give each row ``start + rank`` in ascending key order (rank from 1).

    The result holds the keys, the columns named in ``carry`` and the id.

    Rows are range-partitioned on the key (unless they already are), sorted
    within partitions and checkpointed, so counting and numbering see the same partitions. The
    per-partition counts (one number per partition) become offsets, and each
    row's id is its partition's offset plus its position inside the partition
    (``monotonically_increasing_id`` counts rows in partition order). No step
    gathers rows in one task, everything stays in the JVM, and the ids do not
    depend on the number of partitions.
    """
    keys = list(keys)
    spark = keys_df.sparkSession
    checkpoint_root(spark)
    rows = keys_df.select(*keys, *carry)
    ordered = rows.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys) if partitions else rows.orderBy(*keys)
    ranged = (
        ordered.withColumn("_p", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_p").cast("long"), 33))
        .checkpoint(eager=True)
    )
    counts = {int(r["_p"]): int(r["count"]) for r in ranged.groupBy("_p").count().collect()}
    offsets = []
    running = start
    for p in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    if not offsets:
        return ranged.select(*keys, *carry, F.lit(None).cast("long").alias(id_col)).limit(0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_p") + 1)
    return ranged.select(*keys, *carry, (offset + F.col("_pos") + 1).alias(id_col))


def assign_surrogate_keys(
    keys_df: DataFrame, existing: DataFrame | None, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Stable ids for every distinct key of ``keys_df``.

    Keys found in ``existing`` (key columns plus ``id_col``) keep their id.
    Other keys get ``max(existing id) + 1``, ``+ 2`` ... in ascending key order.
    """
    keys = list(keys)
    wanted = keys_df.select(*keys).distinct()
    if existing is None:
        return number_in_key_order(wanted, keys, id_col, 0)
    base = existing.agg(F.max(id_col)).first()[0] or 0
    known = wanted.join(existing.select(*keys, id_col), keys, "inner")
    fresh = wanted.join(existing.select(*keys), keys, "left_anti")
    return known.unionByName(number_in_key_order(fresh, keys, id_col, int(base)))


def upsert_keep_surrogate(
    target: DataFrame,
    stage: DataFrame,
    keys: Sequence[str],
    id_col: str,
    columns: Sequence[str],
    inserted_partitions: int | None = None,
    highest_id: int | None = None,
) -> DataFrame:
    """Upsert on a natural key while keeping issued ids.

    Matched rows keep their id and take the staged ``columns`` (even null);
    unmatched target rows are unchanged; new keys get the next ids in key
    order. ``stage`` must hold one row per key.

    When ``target`` is bucketed on ``keys`` both joins read it bucket by
    bucket and only the batch is shuffled. ``inserted_partitions`` hashes the
    inserted rows on the key into that many partitions, so a bucketed write
    of the result produces one file per bucket for them too. ``highest_id`` is
    the highest id issued so far, where ``target`` is only a part of the table.
    """
    keys = list(keys)
    updated = update_from(target, stage, keys, columns)
    fresh = stage.join(target.select(*keys), keys, "left_anti")
    base = highest_id if highest_id is not None else target.agg(F.max(id_col)).first()[0] or 0
    carry = [c for c in target.columns if c not in (*keys, id_col)]
    inserted = number_in_key_order(fresh, keys, id_col, int(base), carry=carry).select(*target.columns)
    if inserted_partitions:
        inserted = inserted.repartition(inserted_partitions, *keys)
    return updated.unionByName(inserted)


def upsert_keep_copies(
    target: DataFrame,
    batch: DataFrame,
    winners: DataFrame,
    keys: Sequence[str],
    id_col: str,
    columns: Sequence[str],
    inserted_partitions: int | None = None,
) -> DataFrame:
    """Upsert into a table that may hold a natural key several times.

    Every target copy of a key takes the ``columns`` of ``winners``, which holds
    one row per batch key. Keys that the target lacks are inserted once per row
    of ``batch``, with the next ids in the order of ``keys`` and ``columns``.
    No row goes. ``inserted_partitions`` is as in :func:`upsert_keep_surrogate`.
    """
    keys, columns = list(keys), list(columns)
    fresh = batch.select(*keys, *columns).join(target.select(*keys), keys, "left_anti")
    base = target.agg(F.max(id_col)).first()[0] or 0
    inserted = number_in_key_order(fresh, [*keys, *columns], id_col, int(base)).select(*target.columns)
    if inserted_partitions:
        inserted = inserted.repartition(inserted_partitions, *keys)
    return update_from(target, winners, keys, columns).unionByName(inserted)


def with_surrogate_ids(stage: DataFrame, keys: Sequence[str], id_col: str, columns: Sequence[str]) -> DataFrame:
    """Number a first load 1..n in ascending key order."""
    return number_in_key_order(stage, keys, id_col, carry=columns).select(id_col, *keys, *columns)
