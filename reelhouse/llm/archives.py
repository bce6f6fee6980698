"""Web archives, and a fixity audit that compares two replicas by Merkle trees.

Pages are written as WARC records, one after another, each archive by one task.
An audit never compares replicas record by record. Every record is hashed, and
neighbouring records are hashed together as a range, about sixteen at a time; so
are neighbouring ranges, up to one root for each archive. A range ends where the
hash of its last member says so, not at a fixed place, and offsets are no part
of the hashes. A lost, added or lengthened record therefore changes the range it
stands in and those above it, but none of those behind it. Archives with equal
roots are equal. Otherwise only ranges that the other replica lacks are followed
down, and records are compared in the ranges that the descent ends in.

Stored archives are read back for an audit, as records with their byte offsets.
Every byte of a file belongs to one record. A lost or lengthened record moves
all later ones, so records are compared by their page and not by their offset.

Pages can be compressed one by one, so that a damaged byte spoils one record.

A range does not grow with the archive, and an archive is what one task wrote.
Null urls and pages count as empty.
"""

from __future__ import annotations

import zlib
from base64 import b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root

# How many members a range has on average.
FAN = 16
RECORD_START, RECORD_END = "WARC/1.1\r\n", "\r\n\r\n"
_SCHEMA = "page_id long, archive long, offset long, length long, record string"


def _deflated(texts: pa.Array) -> pa.Array:
    """Each text compressed on its own and written in base64."""
    return pa.array([b64encode(zlib.compress(t.encode())).decode() for t in texts.to_pylist()], pa.string())


def warc_record(
    page_id: Column, url: Column, html: Column, captured: str = "1970-01-01T00:00:00Z", compress: bool = False
) -> Column:
    """A WARC 1.1 resource record without the two line ends that close it; a field of its own names the page."""
    page_id = F.coalesce(page_id.cast("string"), F.lit(""))
    url, html = F.coalesce(url, F.lit("")), F.coalesce(html, F.lit(""))
    digest = F.sha2(F.concat_ws("\n", page_id, url, html), 256)
    body = F.arrow_udf(_deflated, "string")(html) if compress else html
    coding = "\r\nContent-Encoding: deflate\r\nContent-Transfer-Encoding: base64" if compress else ""
    part = lambda start, length: F.substring(digest, start, length)
    uuid = F.concat_ws("-", part(1, 8), part(9, 4), part(13, 4), part(17, 4), part(21, 12))
    head = [
        F.lit(RECORD_START + "WARC-Type: resource\r\nPage-ID: "), page_id,
        F.lit("\r\nWARC-Record-ID: <urn:uuid:"), uuid, F.lit(">\r\nWARC-Date: " + captured),
        F.lit("\r\nWARC-Target-URI: "), url, F.lit(f"\r\nContent-Type: text/html{coding}\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    ]
    return F.concat(*head, body)


def page_records(pages: DataFrame, compress: bool = False) -> DataFrame:
    """``page_id, record`` for ``pages`` (``page_id``, ``url``, ``html``)."""
    record = warc_record(F.col("page_id"), F.col("url"), F.col("html"), compress=compress)
    return pages.select(F.col("page_id").cast("long").alias("page_id"), record.alias("record"))


def pack_records(pages: DataFrame) -> DataFrame:
    """``page_id, archive, offset, length, record`` for ``pages`` (``page_id``, ``url``, ``html``).

    Each partition is an archive. The result is checkpointed, so every reader
    sees the same offsets.
    """
    checkpoint_root(pages.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            length = pc.binary_length(batch["record"]).to_numpy().astype(np.int64) + len(RECORD_END)
            ends = offset + np.cumsum(length)
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], pa.array(np.full(len(length), archive)), pa.array(ends - length), pa.array(length), batch["record"]],
                ["page_id", "archive", "offset", "length", "record"],
            )
            offset = int(ends[-1]) if len(ends) else offset

    return page_records(pages).mapInArrow(pack, _SCHEMA).checkpoint()


def write_archives(records: DataFrame, path: str) -> None:
    """Write records as WARC files, one for each partition."""
    records.select("record").write.option("lineSep", RECORD_END).text(path)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each piece of a file how many bytes of its block come before it."""
    last, at = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        archive, block, size = (batch[c].to_numpy() for c in ("archive", "block", "size"))
        starts = np.cumsum(size) - size
        new = np.ones(len(size), bool)
        new[0] = (archive[0], block[0]) != last
        new[1:] = (archive[1:] != archive[:-1]) | (block[1:] != block[:-1])
        place = starts - np.concatenate([[-at], starts[new]])[np.cumsum(new)]
        last, at = (archive[-1], block[-1]), int(place[-1] + size[-1])
        yield batch.append_column("place", pa.array(place, pa.int64()))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, archive, offset, length, digest`` of every record in the files that ``write_archives`` made.

    Large files are read in blocks by many tasks. Text before the first record
    start of a file counts as a record without a page.
    """
    checkpoint_root(spark)
    between = len(RECORD_END) + len(RECORD_START)
    text, raw = F.col("value"), F.col("value").cast("binary")
    first, last = text.startswith(RECORD_START), text.endswith(RECORD_END)
    skip = F.when(first, len(RECORD_START)).otherwise(0)
    kept = F.octet_length("value") - skip - F.when(last, len(RECORD_END)).otherwise(0)
    pieces = spark.read.option("lineSep", RECORD_END + RECORD_START).text(path).select(
        F.regexp_extract("_metadata.file_name", "part-([0-9]+)", 1).cast("long").alias("archive"),
        F.col("_metadata.file_block_start").alias("block"), F.col("_metadata.file_size").alias("file_size"),
        (F.octet_length("value") + between).cast("long").alias("size"),
        F.regexp_extract("value", r"\A(?:WARC/1\.1\r\n)?WARC-Type: resource\r\nPage-ID: (-?[0-9]+)\r\n", 1).try_cast("long").alias("page_id"),
        F.sha2(F.substring(raw, skip + 1, kept), 256).alias("digest"),
    )
    schema = "archive long, block long, file_size long, size long, page_id long, digest string, place long"
    placed = pieces.mapInArrow(_place, schema).checkpoint()
    earlier = Window.partitionBy("archive").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("archive", "block").agg(F.sum("size").alias("bytes")).select(
        "archive", "block", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("before")
    )
    start = F.col("before") + F.col("place")
    offset = F.greatest(start - len(RECORD_START), F.lit(0))
    end = F.least(start + F.col("size") - len(RECORD_START), F.col("file_size"))
    return placed.join(blocks, ["archive", "block"]).select("page_id", "archive", offset.alias("offset"), (end - offset).alias("length"), "digest")


def record_index(records: DataFrame) -> DataFrame:
    """Place and SHA-256 digest of every record."""
    return records.select("page_id", "archive", "offset", "length", F.sha2("record", 256).alias("digest"))


def build_tree(index: DataFrame, height: int) -> list[DataFrame]:
    """The levels of all archives' trees, from records to roots: ``archive, place, digest`` and the range ``above`` each."""
    level = index.select("archive", F.col("offset").alias("place"), F.sha2(F.concat_ws(":", "length", "digest"), 256).alias("digest"))
    levels, before = [], Window.partitionBy("archive").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    for number in range(height + 1):
        last = F.conv(F.substring("digest", 1, 8), 16, 10).cast("long") % FAN == 0
        above = F.coalesce(F.count_if(last).over(before), F.lit(0)) if number < height else F.lit(0).cast("long")
        levels.append(level.withColumn("above", above).checkpoint())
        members = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda m: m["digest"])
        level = levels[-1].groupBy("archive", F.col("above").alias("place")).agg(F.sha2(F.array_join(members, ","), 256).alias("digest"))
    return [*levels, level.withColumn("above", F.lit(0).cast("long")).checkpoint()]


def _unmatched(ours: DataFrame, theirs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes of each side that the other lacks; of equal nodes, each matches one."""
    copy = F.row_number().over(Window.partitionBy("archive", "digest").orderBy("place"))
    ours, theirs, key = ours.withColumn("copy", copy), theirs.withColumn("copy", copy), ["archive", "digest", "copy"]
    return ours.join(theirs, key, "left_anti").checkpoint(), theirs.join(ours, key, "left_anti").checkpoint()


def differing_records(primary: DataFrame, replica: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``archive, offset`` of the records in each index that the descent through both trees ends in."""
    most = max(i.groupBy("archive").count().agg(F.max("count")).first()[0] or 1 for i in (primary, replica))
    height = -(-(most.bit_length()) // (FAN.bit_length() - 1))
    trees = [build_tree(index, height) for index in (primary, replica)]
    suspects = None
    for levels in zip(*map(reversed, trees), strict=True):
        if suspects:
            below = [s.select("archive", F.col("place").alias("above")) for s in suspects]
            levels = [level.join(b, ["archive", "above"], "left_semi") for level, b in zip(levels, below, strict=True)]
        suspects = _unmatched(*levels)
    return tuple(s.select("archive", F.col("place").alias("offset")) for s in suspects)


def audit_replicas(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two indexes: where they are and whether they changed, are missing or extra."""
    checkpoint_root(primary.sparkSession)
    own, other = differing_records(primary, replica)
    # Of records with the same page in an archive, the first is compared with the first, and so on.
    same = Window.partitionBy("archive", "page_id").orderBy("offset")
    near = lambda index, places: index.join(places, ["archive", "offset"], "left_semi").withColumn("copy", F.row_number().over(same))
    ours = near(primary, own).select("archive", "page_id", "copy", F.struct("offset", "length", "digest").alias("ours"))
    theirs = near(replica, other).select(
        F.col("archive").alias("archive_"), F.col("page_id").alias("page_id_"), F.col("copy").alias("copy_"),
        F.struct("offset", "length", "digest").alias("theirs"),
    )
    match = (F.col("archive") == F.col("archive_")) & F.col("page_id").eqNullSafe(F.col("page_id_")) & (F.col("copy") == F.col("copy_"))
    equal = lambda name: F.col(f"ours.{name}").eqNullSafe(F.col(f"theirs.{name}"))
    both = ours.join(theirs, match, "full").filter(~(equal("length") & equal("digest")))
    problem = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    return both.select(
        F.coalesce("page_id", "page_id_").alias("page_id"), F.coalesce("archive", "archive_").alias("archive"),
        F.coalesce("ours.offset", "theirs.offset").alias("offset"), problem.alias("problem"),
        F.col("ours.digest").alias("expected"), F.col("theirs.digest").alias("found"),
    )
