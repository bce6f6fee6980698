"""Spelling variants: words of a corpus that differ by one letter, grouped under the most frequent form.

Near words are found by scanning sorted word lists. Going down a sorted list,
the edit matrix between one word and the next differs only behind the letters
that the two next to each other share, so its rows up to there are kept. A row
is a band of three cells, since one edit moves letters by one place at most.
Once every cell of a row exceeds one edit, no word with the same beginning can
be near, and the scan jumps over all of them.

One list of the whole vocabulary would be one task. Cut a word in two: an edit
lies in one part, and the other part is equal in both words. So words are listed
with those that share their first half, and again with those that share their
last half; the scan then covers the other half. A list that is still too long is
cut again in the same way, until it is short or its words differ in one place
only. Nothing is left out, and a list holds a bounded number of words.

Words are compared by code points. Null texts and null words count as absent.
Of equally frequent forms the first in code-point order is taken.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from itertools import groupby, pairwise
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 5
LIST_WORDS = 50
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LAST = "\U0010ffff"


def letter_runs(text: Column | str, min_letters: int = 1) -> Column:
    """All runs of at least ``min_letters`` Latin letters in a text, with A to Z in lower case."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.regexp_extract_all(F.translate(text, _CAPITALS, _CAPITALS.lower()), F.lit(f"[{LETTERS}]{{{min_letters},}}+"), F.lit(0))


def vocabulary(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = 3) -> DataFrame:
    """``word, n``: the words of ``words`` (``word``) that are long and frequent enough."""
    counted = words.filter(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.filter(F.col("n") >= min_count)


def _lists(words: DataFrame, list_words: int) -> DataFrame:
    """``list, low, high, size, part, word, n``: every word in all lists in which near words may stand.

    A list compares words of ``size`` letters with each other and with words one
    letter shorter. Its words agree in the first ``low`` letters and in those
    behind the place ``high``, counted for the longer words. ``part`` is what
    lies between.
    """
    key = F.xxhash64("size", "low", "high", F.expr("left(word, low)"), F.expr("right(word, size - high)"))

    def halves(lists: DataFrame) -> DataFrame:
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        parts = F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), F.col("high")))
        return lists.select("size", "word", "n", F.inline(parts)).withColumn("list", key)

    sizes = F.array(F.length("word"), F.length("word") + 1)
    whole = words.select("word", "n", F.explode(sizes).alias("size")).withColumns({"low": F.lit(0), "high": F.col("size")})
    open_lists, done = halves(whole), None
    while True:
        long = open_lists.filter(F.col("high") - F.col("low") > 1).groupBy("list").count().filter(F.col("count") > list_words).select("list")
        long = long.checkpoint()
        if long.isEmpty():
            lists = open_lists if done is None else done.unionByName(open_lists)
            return lists.withColumn("part", F.expr("substring(word, low + 1, length(word) - size + high - low)"))
        short = open_lists.join(long, "list", "left_anti")
        done = short if done is None else done.unionByName(short)
        open_lists = halves(open_lists.join(long, "list", "left_semi")).checkpoint()


@cache
def _next_row(row: tuple[int, int, int], left: bool, here: bool, right: bool) -> tuple[int, int, int]:
    """The edit matrix's next row beside the diagonal, from which of the three letters match; 2 stands for more than one edit."""
    first = min(row[0] + (not left), row[1] + 1, 2)
    second = min(row[1] + (not here), first + 1, row[2] + 1, 2)
    return first, second, min(row[2] + (not right), second + 1, 2)


def near_pairs(words: list[str]) -> Iterator[tuple[int, int]]:
    """Positions of the words in a sorted list that are one edit apart, each pair once."""
    shared = [0, *(len(commonprefix(pair)) for pair in pairwise(words))]
    beyond = "\0" * (max(map(len, words), default=0) + 1)
    for at, word in enumerate(words):
        # The k-th row belongs to the first k letters of the listed word.
        rows, other, letters = [(2, 0, 1)], at + 1, f"\0{word}{beyond}"
        while other < len(words):
            listed = words[other]
            if other > at + 1:
                del rows[shared[other] + 1 :]
            for depth in range(len(rows), len(listed) + 1):
                letter = listed[depth - 1]
                row = _next_row(rows[-1], letters[depth - 1] == letter, letters[depth] == letter, letters[depth + 1] == letter)
                if 0 not in row and 1 not in row:
                    # No word that goes on from these letters is near.
                    other = bisect_left(words, listed[:depth] + _LAST, other + 1)
                    break
                rows.append(row)
            else:
                gap = len(word) - len(listed)
                if abs(gap) <= 1 and rows[-1][gap + 1] == 1:
                    yield at, other
                other += 1


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of every list; the rows come sorted by list and part."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("list", "size", "low", "high", "part", "word", "n")), strict=True)

    def write(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found, strict=True) if found else [[], [], []]
        types = [pa.string(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["word", "near", "near_n"])

    found = []
    for _, entries in groupby(rows(), key=lambda r: r[:4]):
        entries = list(entries)
        if len(entries) < 2:
            continue
        _, size, low, high = entries[0][:4]
        for i, j in near_pairs([e[4] for e in entries]):
            (a, count_a), (b, count_b) = entries[i][5:], entries[j][5:]
            # A pair can meet in several lists; it counts where its first difference lies.
            if max(len(a), len(b)) == size and low <= len(commonprefix((a, b))) < high:
                found += [(a, b, count_b), (b, a, count_a)]
        if len(found) > 10_000:
            yield write(found)
            found = []
    yield write(found)


def near_words(words: DataFrame, list_words: int = LIST_WORDS) -> DataFrame:
    """``word, near, near_n``: every word of ``words`` (``word``, ``n``) with each word one edit away and its count."""
    checkpoint_root(words.sparkSession)
    lists = _lists(words, list_words).repartition("list").sortWithinPartitions("list", "size", "low", "high", "part")
    return lists.select("list", "size", "low", "high", "part", "word", "n").mapInArrow(_scan, "word string, near string, near_n long")


def spelling_forms(words: DataFrame, min_ratio: float = 2.0, list_words: int = LIST_WORDS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (distinct ``word``, ``n``).

    The form of a word is its most frequent near word, if that is ``min_ratio``
    times as frequent or more. The root is where forms lead in the end. Counts
    grow along the way, so there are no circles, and each round doubles the
    steps that a word has gone.
    """
    checkpoint_root(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(words, list_words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.order") >= min_ratio * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.order")).alias("form_n"),
    ).checkpoint()
    ways = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        ways = ways.checkpoint()
        if ways.filter("moved").isEmpty():
            break
        ways = ways.drop("moved")
    return forms.join(ways.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
