"""Benchmark decontamination: find short test items inside long documents.

An item leaks when at least four fifths of its five-word shingles occur in a
document. MinHash compares sets of like size, and an item of forty words is
nothing like a document of ten thousand, so the search is partitioned by size:
items fall into classes whose sizes differ by at most the square root of two,
and for each class the documents are read in overlapping windows a little
longer than its largest item. An item that is present then makes up a known
share of some window, which fixes the number of hash functions that finds it
with the target recall. Every candidate is verified on the whole document by
exact containment.

Items are held in blocks of bounded size that every task reads; a larger
benchmark takes more blocks, never more memory. Documents are not shuffled.
Items of fewer than five words cannot be told from ordinary prose and never
match; null and empty texts on either side match nothing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.labelled import read_table
from reelhouse.llm.words import normal_shingles

LEAKS = "array<struct<item_id: long, containment: double>>"
_RATIO = math.sqrt(2)
_MAP_BITS = 22


def hash_functions(containment: float, recall: float) -> int:
    """Functions needed so that a contained item shares a minimum with its window.

    The smallest item of a class with largest size 1 has size 1 / sqrt(2); its
    window has size 3 / 2.
    """
    shared = containment / _RATIO
    similarity = shared / (1.5 + (1 - containment) / _RATIO)
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity))


def multipliers(count: int, seed: int = 7) -> np.ndarray:
    """Odd 64-bit factors; multiplying hashed values by each gives that many orders of the same set."""
    return np.random.default_rng(seed).integers(1, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class SizeClass:
    """Items of like size: their minima under each hash function, sorted, with the items that have them."""

    largest: int
    minima: list[np.ndarray]
    holders: list[np.ndarray]
    seen: np.ndarray


class ItemBlock:
    """A bounded block of benchmark items, searched for in any number of texts."""

    def __init__(self, items: pd.DataFrame, shingle_size: int, containment: float, recall: float):
        self.shingle_size, self.containment = shingle_size, containment
        self.factors = multipliers(hash_functions(containment, recall))
        self.ids, self.sets = [], []
        row = 0
        for part, shingles, first in normal_shingles(pa.array(items["text"], pa.string()), shingle_size):
            for i in range(part.rows):
                if first[i + 1] > first[i]:
                    self.ids.append(items["item_id"].iloc[row])
                    self.sets.append(np.unique(shingles[first[i] : first[i + 1]]))
                row += 1
        self.classes = self._by_size()

    def _by_size(self) -> list[SizeClass]:
        sizes = np.array([len(s) for s in self.sets], int)
        number = np.floor(np.log(np.maximum(sizes, 1)) / math.log(_RATIO) + 1e-9).astype(int)
        out = []
        for value in np.unique(number):
            members = np.flatnonzero(number == value)
            minima, holders, seen = [], [], np.zeros(1 << _MAP_BITS, bool)
            for factor in self.factors:
                least = np.array([(self.sets[m] * factor).min() for m in members], np.uint64)
                order = np.argsort(least)
                minima.append(least[order])
                holders.append(members[order])
                seen[(least >> np.uint64(20)) & np.uint64((1 << _MAP_BITS) - 1)] = True
            out.append(SizeClass(int(sizes[members].max()), minima, holders, seen))
        return out

    def _candidates(self, shingles: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a text and an item whose minima agree in some window."""
        found: set[tuple[int, int]] = set()
        for group in self.classes:
            step = max(1, math.ceil(group.largest / 2))
            counts = -(-np.diff(first) // step)
            firsts = np.concatenate([[0], np.cumsum(counts)])
            text = np.repeat(np.arange(len(counts)), counts)
            starts = np.repeat(first[:-1] - firsts[:-1] * step, counts) + np.arange(firsts[-1]) * step
            next_same, third_same = text[1:] == text[:-1], text[2:] == text[:-2]
            for factor, minima, holders in zip(self.factors, group.minima, group.holders, strict=True):
                blocks = np.minimum.reduceat(shingles * factor, starts)
                least = blocks.copy()
                np.minimum(least[:-1], blocks[1:], out=least[:-1], where=next_same)
                np.minimum(least[:-2], blocks[2:], out=least[:-2], where=third_same)
                maybe = np.flatnonzero(group.seen[(least >> np.uint64(20)) & np.uint64((1 << _MAP_BITS) - 1)])
                low = np.searchsorted(minima, least[maybe], "left")
                high = np.searchsorted(minima, least[maybe], "right")
                for window, a, b in zip(maybe[high > low], low[high > low], high[high > low], strict=True):
                    found.update((int(text[window]), int(item)) for item in holders[a:b])
        return found

    def search(self, texts: pa.Array) -> pa.Array:
        """For every text, the items it contains and the share of their shingles found in it."""
        leaks: list[list[dict]] = [[] for _ in range(len(texts))]
        for part, shingles, first in normal_shingles(texts, self.shingle_size):
            if not len(shingles) or not self.classes:
                continue
            own, row = np.zeros(0, np.uint64), -1
            for text, item in sorted(self._candidates(shingles, first)):
                if text != row:
                    own, row = np.unique(shingles[first[text] : first[text + 1]]), text
                share = float(np.isin(self.sets[item], own, assume_unique=True).mean())
                if share >= self.containment:
                    item_id = None if pd.isna(self.ids[item]) else int(self.ids[item])
                    leaks[part.first_row + text].append({"item_id": item_id, "containment": share})
        return pa.array(leaks, pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])))


def _search_column(text: Column | str, block: ItemBlock) -> Column:
    def search(texts: pa.Array) -> pa.Array:
        return block.search(texts)

    return F.arrow_udf(search, LEAKS)(text)


def leaked_items(
    text: Column | str,
    benchmark: DataFrame,
    containment: float = 0.8,
    shingle_size: int = 5,
    recall: float = 0.9999,
    items_per_block: int = 20_000,
) -> Column:
    """An array of the benchmark items that each text contains, with the share found.

    ``benchmark`` has ``item_id`` and ``text``. It is read in blocks of about
    ``items_per_block`` items, each searched for in the same pass.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter(F.length("text") > 0).distinct()
    blocks = max(1, -(-items.count() // items_per_block))
    columns = []
    for number in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
        columns.append(_search_column(text, ItemBlock(block.toPandas(), shingle_size, containment, recall)))
    return F.concat(*columns) if blocks > 1 else columns[0]


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and each benchmark item that it contains."""
    found = documents.select("doc_id", F.explode(leaked_items("text", benchmark)).alias("leak"))
    return found.select("doc_id", "leak.item_id", "leak.containment")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, to be kept out of training data."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
