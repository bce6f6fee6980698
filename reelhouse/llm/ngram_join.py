"""N-gram Jaccard join: groups of documents that share most five-word shingles.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.8. Documents with the same shingles are one text from
the start, so exact copies cost one row each and are never paired. For
different texts, MinHash values are cut into bands; the number of bands and the
rows in each follow from the similarity and the target recall. Band hashes are
shuffled, and texts that share a bucket, directly or through others, form a
neighbourhood in which every link must lie.

A neighbourhood is verified on the full shingle sets in blocks of bounded size:
each task compares one block with another and returns, for each text, how many
links it has there and the smallest text that it reaches. Links are counted but
never written out as pairs, and a group of any size is spread over many tasks.

Texts of fewer than five words have no shingle; they are linked only to texts
with the same words, null and empty texts to each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.decontaminate import multipliers
from reelhouse.llm.labelled import read_table
from reelhouse.llm.words import letter_bytes, mix, shingle_hashes, slices
from reelhouse.operators.graph import connected_components
from reelhouse.session import checkpoint_root

SHINGLE_SIZE = 5
# A block of texts for one verifying task: so many shingles and texts on average.
BLOCK_SHINGLES = 200_000
BLOCK_TEXTS = 500


def choose_bands(similarity: float, recall: float, max_functions: int = 256) -> tuple[int, int]:
    """``(bands, rows)`` that find a pair of this similarity with the recall.

    More rows to a band let fewer unlike pairs through but need more bands; the
    most rows that ``max_functions`` hash functions allow are taken.
    """
    best = (math.ceil(math.log(1 - recall) / math.log(1 - similarity)), 1)
    for rows in range(2, max_functions + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows > max_functions:
            break
        best = (bands, rows)
    return best


def _totals(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each text's values modulo 2**64."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def _word_keys(texts: pa.Array) -> Iterator[tuple]:
    """Per slice: shingles, and a key that equal word sequences share."""
    import pyarrow.compute as pc

    for part in slices(pc.utf8_lower(texts)):
        starts, ends, first = part.spans(letter_bytes(part.data))
        words = part.hashes(starts, ends)
        shingles, first_shingle = shingle_hashes(words, first, SHINGLE_SIZE)
        place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
        short = _totals(mix(words + place.astype(np.uint64)), first)
        key = np.where(np.diff(first_shingle) > 0, _totals(mix(shingles), first_shingle), mix(short + np.uint64(1)))
        yield part, shingles, first_shingle, key


def text_sketch(text: Column | str, similarity: float = 0.8, recall: float = 0.999) -> Column:
    """``struct<node, size, bands>``: the text's identity, its number of shingles and its band hashes."""
    bands, rows = choose_bands(similarity, recall)
    factors = multipliers(bands * rows, seed=11)

    def sketch(texts: pa.Array) -> pa.Array:
        node, size = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        hashes: list[np.ndarray] = []
        for part, shingles, first, key in _word_keys(texts):
            at = slice(part.first_row, part.first_row + part.rows)
            node[at], size[at] = key.view(np.int64), np.diff(first)
            filled = np.flatnonzero(np.diff(first))
            own = np.zeros((part.rows, bands), np.uint64)
            if len(filled):
                for band in range(bands):
                    h = np.full(len(filled), band, np.uint64)
                    for factor in factors[band * rows : (band + 1) * rows]:
                        h = mix(h * np.uint64(31) + np.minimum.reduceat(shingles * factor, first[filled]))
                    own[filled, band] = h
            hashes.append(own)
        flat = np.concatenate(hashes) if hashes else np.zeros((0, bands), np.uint64)
        keep = size > 0
        offsets = np.concatenate([[0], np.cumsum(np.where(keep, bands, 0))]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat[keep].reshape(-1).view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(node), pa.array(size), lists], ["node", "size", "bands"])

    return F.arrow_udf(sketch, "node long, size long, bands array<long>")(text)


def text_shingles(text: Column | str) -> Column:
    """``struct<node, shingles>``: the text's identity and its distinct shingle hashes."""

    def shingled(texts: pa.Array) -> pa.Array:
        nodes, sets = [], []
        for part, shingles, first, key in _word_keys(texts):
            nodes.append(key.view(np.int64))
            sets += [np.unique(shingles[first[i] : first[i + 1]]).view(np.int64) for i in range(part.rows)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(nodes) if nodes else np.zeros(0, np.int64)), pa.array(sets, pa.list_(pa.int64()))],
            ["node", "shingles"],
        )

    return F.arrow_udf(shingled, "node long, shingles array<long>")(text)


def _neighbourhoods(texts: DataFrame) -> DataFrame:
    """``(node, size, area, parts)`` for texts that share a bucket with another text."""
    members = texts.filter("size > 0").select("node", F.posexplode("bands").alias("band", "hash"))
    buckets = members.groupBy("band", "hash").agg(F.min("node").alias("src"), F.max("node").alias("other"))
    shared = buckets.filter("src != other").select("band", "hash", "src")
    stars = members.join(shared, ["band", "hash"]).select("src", F.col("node").alias("dst")).distinct()
    areas = connected_components(stars).withColumnRenamed("component", "area")
    placed = areas.join(texts.select("node", "size"), "node")
    parts = placed.groupBy("area").agg(
        F.greatest(F.ceil(F.sum("size") / BLOCK_SHINGLES), F.ceil(F.count("node") / BLOCK_TEXTS)).cast("int").alias("parts")
    )
    return placed.join(parts, "area")


def _local_links(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """A matrix that is true where a left and a right set are similar enough."""
    sizes = np.array([len(s) for s in left + right])
    values, column = np.unique(np.concatenate(left + right), return_inverse=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    often = np.bincount(column, minlength=len(values)) > 1
    number = np.cumsum(often) - 1
    row, column = row[often[column]], number[column[often[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    width = 2048
    for start in range(0, int(often.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        tile = np.zeros((len(sizes), width), np.float32)
        tile[row[a:b], column[a:b] - start] = 1
        common += tile[: len(left)] @ tile[len(left) :].T
    union = sizes[: len(left), None] + sizes[None, len(left) :] - common
    return common >= similarity * union - 1e-6


def _smallest_reached(links: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The smallest node that each node reaches over any number of links."""
    label = nodes.copy()
    while True:
        top = np.iinfo(np.int64).max
        step = np.minimum(label, np.where(links, label[None, :], top).min(axis=1))
        if (step == label).all():
            return label
        label = step


def _verify(similarity: float):
    """Count the links between two blocks of one neighbourhood, or within one."""

    def verify(table: pa.Table) -> pa.Table:
        node = table["node"].to_numpy()
        home = table["home"].to_numpy()
        sets = [np.asarray(s.values) for s in table["shingles"].combine_chunks()]
        first = home == home.min()
        if table["own"][0].as_py():
            links = _local_links(sets, sets, similarity)
            np.fill_diagonal(links, False)
        else:
            a, b = np.flatnonzero(first), np.flatnonzero(~first)
            links = np.zeros((len(node), len(node)), bool)
            if len(a) and len(b):
                between = _local_links([sets[i] for i in a], [sets[i] for i in b], similarity)
                links[np.ix_(a, b)] = between
                links[np.ix_(b, a)] = between.T
        linked = links.sum(axis=1)
        kept = linked > 0
        reached = _smallest_reached(links, node)
        return pa.table({"node": node[kept], "reached": reached[kept], "links": linked[kept].astype(np.int64)})

    return verify


def _links(neighbourhoods: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """``(node, reached, links)``, one row for each text and block in which it has links."""
    home = F.pmod(F.xxhash64("node", F.lit(3)), F.col("parts")).cast("int")
    placed = neighbourhoods.join(shingles, "node").select("node", "area", "parts", "shingles", home.alias("home"))
    pairs = placed.select(
        "node", "area", "home", "shingles", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    ).select(
        "node", "area", "home", "shingles", F.least("home", "other").alias("a"), F.greatest("home", "other").alias("b"),
        (F.col("home") == F.col("other")).alias("own"),
    )
    return pairs.groupBy("area", "a", "b").applyInArrow(_verify(similarity), "node long, reached long, links long")


def _classes(documents: DataFrame, similarity: float, recall: float) -> tuple[DataFrame, DataFrame]:
    """The node of every row, and for every node its class (``first``: its smallest id and that row's key) and counts."""
    checkpoint_root(documents.sparkSession)
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    sketched = keyed.select("doc_id", "key", text_sketch("text", similarity, recall).alias("s")).select("doc_id", "key", "s.*").checkpoint()
    texts = sketched.groupBy("node").agg(
        F.min(F.struct("doc_id", "key")).alias("from"), F.first("size").alias("size"), F.first("bands").alias("bands"),
        F.count(F.lit(1)).alias("rows"),
    ).checkpoint()
    areas = _neighbourhoods(texts).checkpoint()
    wanted = areas.join(texts, "node").select(F.col("from.key").alias("key"))
    source = keyed.join(wanted, "key").dropDuplicates(["key"])
    shingles = source.select(text_shingles("text").alias("s")).select("s.*")
    links = _links(areas, shingles, similarity).checkpoint()
    components = connected_components(links.select(F.col("node").alias("src"), F.col("reached").alias("dst")))
    linked = components.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node")
    labelled = texts.select("node", "rows", "from").join(linked, "node", "left").select(
        "node", "rows", "from", F.coalesce("component", "node").alias("component"), F.coalesce("links", F.lit(0)).alias("n_links")
    )
    first = labelled.groupBy("component").agg(F.min("from").alias("first"))
    return sketched.select("doc_id", "node"), labelled.join(first, "component").select("node", "rows", "n_links", "first")


def similar_groups(documents: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per document: its class, its links and its copies.

    ``class_id`` is the smallest ``doc_id`` of all documents connected by links,
    ``n_links`` counts the different texts that the document is linked to and
    ``n_copies`` the other documents with the same shingles. Repeated rows count
    as copies; columns other than ``doc_id`` and ``text`` are not read.
    """
    rows, classes = _classes(documents, similarity, recall)
    return rows.join(classes, "node").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "n_links", (F.col("rows") - 1).alias("n_copies")
    )


def keep_one_of_each(documents: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """The documents without copies and near copies: of each class the row with the smallest id stays.

    All columns are kept. Of rows with equal id and text one stays.
    """
    _, classes = _classes(documents, similarity, recall)
    key = "_key" + "_" * max(map(len, documents.columns))  # longer than any column's own name
    chosen = classes.select(F.col("first.key").alias(key)).distinct()
    keyed = documents.withColumn(key, F.xxhash64("doc_id", "text")).join(chosen, key)
    return keyed.dropDuplicates([key]).select(*documents.columns)


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are copies or near copies of each other."""
    return similar_groups(read_table(spark, source_dir, "documents"))
