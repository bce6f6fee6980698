"""A keyed snapshot table maintained from a stream's micro-batches.

Each micro-batch (``foreachBatch``) writes one complete new version of the
table under ``<path>/epoch=<n>/attempt=<id>``. A version counts once Spark's
committer has written its ``_SUCCESS`` marker, and readers take the newest
committed epoch. A micro-batch replayed after a restart recomputes its
version from the previous epoch's, so replays neither lose nor double rows,
and no file is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelhouse.sources.filesystem import FileSystem


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.fs = FileSystem(spark)

    def _committed(self) -> list[tuple[int, str]]:
        out = []
        for name in self.fs.list_names(self.path):
            if not name.startswith("epoch="):
                continue
            epoch = int(name.split("=", 1)[1])
            for attempt in self.fs.list_names(f"{self.path}/{name}"):
                folder = f"{self.path}/{name}/{attempt}"
                if self.fs.exists(f"{folder}/_SUCCESS"):
                    out.append((epoch, folder))
        return sorted(out)

    def version_before(self, epoch: int) -> DataFrame | None:
        """The newest committed version written by an earlier epoch."""
        earlier = [folder for e, folder in self._committed() if e < epoch]
        return self.spark.read.schema(self.schema).parquet(earlier[-1]) if earlier else None

    def latest(self) -> DataFrame:
        """The newest committed version (empty before the first micro-batch)."""
        versions = self._committed()
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(versions[-1][1])

    def next_epoch(self) -> int:
        """The number after the newest committed epoch."""
        return max((epoch for epoch, _ in self._committed()), default=-1) + 1

    def changes(self) -> DataFrame:
        """The rows of all committed epochs together.

        For tables whose micro-batches write only what changed. Attempts at one
        epoch hold the same rows, so one of them is read.
        """
        folders = dict(self._committed())
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders.values())

    def write(self, df: DataFrame, epoch: int) -> str:
        folder = f"{self.path}/epoch={epoch:012d}/attempt={uuid.uuid4().hex[:12]}"
        df.select(*[f.name for f in self.schema.fields]).write.parquet(folder)
        return folder


def keyed_upsert_writer(table: SnapshotTable, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each micro-batch into ``table``.

    Rows of the micro-batch replace the rows with the same key (the micro-batch
    of an ``update``-mode aggregation holds the new values of every key that
    changed).
    """
    keys = list(keys)

    def write(batch: DataFrame, epoch: int) -> None:
        previous = table.version_before(epoch)
        if previous is None:
            table.write(batch, epoch)
        else:
            kept = previous.join(batch.select(*keys), keys, "left_anti")
            table.write(kept.unionByName(batch.select(*previous.columns)), epoch)

    return write
