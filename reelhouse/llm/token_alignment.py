"""Which tokens of one tokenizer correspond to which tokens of another, over a whole corpus.

Two tokenizers cut the same bytes at different places. Tokens that overlap,
directly or through others, belong together, and the places where both cut are
the borders of such groups. A model can be moved to another vocabulary with the
pairs of tokens that share groups in many documents.

Groups are found by pointer jumping. Every token points to the token that
overlaps it and ends farthest to the right; one that ends where a token of the
other side ends is terminal. All pointers of a slice of text are then replaced
by their successor's pointer until none moves, which takes as many steps as the
logarithm of the longest group. The terminal token names the group.

Both tokenizers treat words apart, so each worker encodes a distinct word once
and keeps its tokens for the texts that follow.

Texts that are null or empty, or that a tokenizer does not give back byte for
byte, have no tokens. Repeated rows and ids count as documents of their own.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.bpe import Codec, read_definition, tokenizer_file
from reelhouse.llm.labelled import read_table
from reelhouse.llm.words import SLICE_BYTES, TextSlice, slices
from reelhouse.session import checkpoint_root, new_work_dir

SPACE_MARK = "▁"
# Words that a worker remembers for each tokenizer; beyond them it starts afresh.
KEPT_WORDS = 300_000
# Pairs whose counts are sent to every task: those that make up at least this part of all pairs, hence no more of them.
FREQUENT_PAIRS = 200_000
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, alignment string, pairs array<struct<a: int, b: int, links: long>>"


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of consecutive ranges, one range after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class PieceCodec:
    """Encodes texts with a piece vocabulary, a distinct word at a time."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(pieces)
        ]
        self.lengths = np.array([len(b) for b in self.bytes], np.int64)
        # No piece goes on behind the end of a word, unless the vocabulary was made otherwise.
        self.words_apart = not any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", p) for p in pieces)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.whole = np.zeros(0, bool)
        self.tokens = np.zeros(0, np.int32)

    def _learn(self, at: np.ndarray, hashes: np.ndarray, words: list[bytes]) -> None:
        """Encode new words; ``whole`` tells whether their pieces give back their bytes."""
        # The tokenizer itself puts one space before a text, unless that is empty.
        encoded = self.model.encode([w[1:].decode() for w in words], num_threads=1)
        encoded = [ids if w != b" " else [self.model.piece_to_id(SPACE_MARK)] for ids, w in zip(encoded, words, strict=True)]
        counts = np.array([len(ids) for ids in encoded], np.int64)
        whole = np.array([b"".join([self.bytes[i] for i in ids]) == w for ids, w in zip(encoded, words, strict=True)], bool)
        self.known = np.insert(self.known, at, hashes)
        self.first = np.insert(self.first, at, len(self.tokens) + np.cumsum(counts) - counts)
        self.count = np.insert(self.count, at, counts)
        self.whole = np.insert(self.whole, at, whole)
        self.tokens = np.concatenate([self.tokens, np.array([i for ids in encoded for i in ids], np.int32)])

    def encode(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts of a slice in a row, how many each text has, and whether they give back its bytes.

        Every text that is not empty must begin with a space.
        """
        filled = part.offsets[:-1][np.diff(part.offsets) > 0]
        starts = filled
        if self.words_apart:
            space = part.data == 32
            border = np.zeros(len(space), bool)
            border[1:] = space[1:] & ~space[:-1]
            border[filled] = True
            starts = np.flatnonzero(border)
        ends = np.append(starts[1:], len(part.data))[: len(starts)]
        distinct, example, word = np.unique(part.hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > KEPT_WORDS:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != distinct) if len(self.known) else np.arange(len(distinct))
        if len(new):
            data = part.data.tobytes()
            self._learn(at[new], distinct[new], [data[starts[i] : ends[i]] for i in example[new]])
            at = np.searchsorted(self.known, distinct)
        at = at[word]
        first_word = np.searchsorted(starts, part.offsets)
        total = lambda values: np.diff(np.append(0, np.cumsum(values))[first_word])
        return self.tokens[_ranges(self.first[at], self.count[at])], total(self.count[at]), total(~self.whole[at]) == 0


def group_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of both sides, numbered from left to right.

    ``ends_a`` and ``ends_b`` rise and have the same last value: where the
    tokens end that cover the same bytes.
    """
    n = len(ends_a)
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    points = np.concatenate([np.where(ends_b[over_a] == ends_a, np.arange(n), n + over_a), over_b]) if n else np.zeros(0, np.int64)
    while True:
        onward = points[points]
        if np.array_equal(onward, points):
            break
        points = onward
    terminal = np.zeros(n + 1, np.int64)
    terminal[1:][points[:n]] = 1
    group = np.cumsum(terminal)[points]
    return group[:n], group[n:]


def _counted(values: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order and the sum of their weights."""
    if weights is None:
        return np.unique(values, return_counts=True)
    distinct, place = np.unique(values, return_inverse=True)
    return distinct, np.bincount(place, weights, len(distinct)).astype(np.int64)


class Aligner:
    """Encodes texts with both tokenizers and groups their tokens."""

    def __init__(self, definition: str, model: bytes):
        plain = json.loads(definition)
        plain["added_tokens"] = []  # their strings inside a text are ordinary text
        self.a, self.b = Codec(json.dumps(plain), KEPT_WORDS), PieceCodec(model)
        numbers = [str(i).encode() for i in range(max(len(self.a.lengths), len(self.b.lengths)))]
        self.digits = np.array([len(s) for s in numbers], np.int64)
        self.digit_starts = np.cumsum(self.digits) - self.digits
        self.number_text = np.frombuffer(b"".join(numbers), np.uint8)

    def _write(self, ids: tuple, groups: tuple, n_groups: int, text_tokens: np.ndarray) -> pa.Array:
        """The alignment of each text: ``a1,a2|b1;a3|b2,b3``."""
        (a, b), (ga, gb) = ids, groups
        of_a, of_b = np.bincount(ga, minlength=n_groups), np.bincount(gb, minlength=n_groups)
        place_a = np.arange(len(a)) + (np.cumsum(of_b) - of_b)[ga]
        place_b = np.arange(len(b)) + np.cumsum(of_a)[gb]
        every, sign = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        every[place_a], every[place_b] = a, b
        sign[np.cumsum(of_a + of_b) - of_b - 1] = ord("|")
        sign[np.cumsum(of_a + of_b) - 1] = ord(";")
        lengths = self.digits[every] + 1
        ends = np.cumsum(lengths)
        out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
        out[ends - 1] = sign
        inside = np.ones(len(out), bool)
        inside[ends - 1] = False
        out[inside] = self.number_text[_ranges(self.digit_starts[every], lengths - 1)]
        # The last sign of a text closes nothing and is left out.
        inside[:] = True
        last = np.cumsum(text_tokens)[text_tokens > 0] - 1
        inside[ends[last] - 1] = False
        size = np.diff(np.append(0, np.append(0, ends)[np.cumsum(text_tokens)])) - (text_tokens > 0)
        offsets = np.append(0, np.cumsum(size)).astype(np.int64)
        text = pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(out[inside]))
        return text.cast(pa.string())

    def _align_slice(self, part: TextSlice, texts: pa.Array) -> pa.StructArray:
        b, n_b, whole = self.b.encode(part)
        encoded = self.a.encode(texts)
        a, n_a = encoded.values.to_numpy(), np.diff(encoded.offsets.to_numpy()).astype(np.int64)
        a, b = a[np.repeat(whole, n_a)], b[np.repeat(whole, n_b)]
        n_a, n_b = n_a * whole, n_b * whole
        ga, gb = group_tokens(np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b]))
        n_groups = int(ga[-1]) + 1 if len(ga) else 0
        text_of_group = np.zeros(n_groups, np.int64)
        text_of_group[ga] = np.repeat(np.arange(part.rows), n_a)
        # Within a group every distinct id of one side meets every one of the other, as often as both occur.
        keys_a, times_a = _counted(ga << 32 | a)
        keys_b, times_b = _counted(gb << 32 | b)
        first_b = np.searchsorted(keys_b >> 32, np.arange(n_groups + 1))
        partners = np.diff(first_b)[keys_a >> 32]
        other = _ranges(first_b[keys_a >> 32], partners)
        size_b = len(self.b.lengths)
        pair = (text_of_group[keys_a >> 32] * len(self.a.lengths) + (keys_a & 0xFFFFFFFF)) * size_b
        pairs, links = _counted(np.repeat(pair, partners) + (keys_b[other] & 0xFFFFFFFF), np.repeat(times_a, partners) * times_b[other])
        text, pair = np.divmod(pairs, len(self.a.lengths) * size_b)
        linked = pa.StructArray.from_arrays(
            [pa.array((pair // size_b).astype(np.int32)), pa.array((pair % size_b).astype(np.int32)), pa.array(links)], ["a", "b", "links"]
        )
        per_text = lambda at, values=None: pa.array(np.bincount(at, values, part.rows).astype(np.int64))
        return pa.StructArray.from_arrays(
            [
                pa.array(n_a), pa.array(n_b), per_text(text_of_group), per_text(text, links),
                self._write((a, b), (ga, gb), n_groups, n_a + n_b),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(part.rows + 1)).astype(np.int32)), linked),
            ],
            ["n_a", "n_b", "n_groups", "n_links", "alignment", "pairs"],
        )

    def align(self, texts: pa.Array) -> Iterator[pa.StructArray]:
        """The alignments of all texts, a slice at a time, so that memory does not grow with their number."""
        for part in slices(texts, SLICE_BYTES // 2):
            own = texts.slice(part.first_row, part.rows).fill_null("")
            spaced = pc.if_else(pc.equal(own, ""), "", pc.binary_join_element_wise(" ", own, ""))
            yield self._align_slice(next(slices(spaced, len(part.data) + part.rows + 1)), spaced)


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    """One aligner for each worker process, kept between tasks with the words it knows."""
    return Aligner(definition, model)


def align(documents: DataFrame, definition: str, model: bytes) -> DataFrame:
    """``doc_id`` and ``ALIGNED`` for ``documents`` (``doc_id``, ``text``): counts, the groups as text, and linked ids.

    ``definition`` is a byte-level BPE file's text, whose side is called a, and
    ``model`` a piece model's bytes, side b. Side a encodes the text behind one
    space, which side b adds by itself. A link joins two tokens of a group;
    ``pairs`` has each pair of ids once, with the number of its links.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for part in _aligner(definition, model).align(batch["text"]):
                ids = batch["doc_id"].slice(row, len(part))
                yield pa.RecordBatch.from_arrays([ids, *part.flatten()], ["doc_id", *part.type.names])
                row += len(part)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(aligned, f"doc_id long, {ALIGNED}")


def pair_documents(aligned: DataFrame) -> DataFrame:
    """``a, b, documents, best``: how many documents link two ids, and whether no partner of ``a`` has more."""
    counts = aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents"))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def link_support(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``row, n_best, count_sum`` for the rows of ``aligned`` (``row``, ``pairs``) that have links.

    Frequent pairs stand in most documents, so their counts go to every task;
    there are at most ``FREQUENT_PAIRS`` of them whatever the corpus. Only rare
    pairs are shuffled.
    """
    total = counts.agg(F.sum("documents")).first()[0] or 0
    frequent = F.col("documents") * FREQUENT_PAIRS >= total
    links = aligned.select("row", F.inline("pairs"))
    common = F.broadcast(counts.filter(frequent))
    measured = links.join(common, ["a", "b"]).unionByName(
        links.join(common, ["a", "b"], "left_anti").join(counts.filter(~frequent), ["a", "b"])
    )
    return measured.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("documents")).alias("count_sum")
    )


def alignment_report(documents: DataFrame, definition: str, model: bytes) -> DataFrame:
    """One row for each document: its groups and links, and how well the corpus supports the links."""
    spark = documents.sparkSession
    checkpoint_root(spark)
    digest = F.when(F.col("n_a") > 0, F.sha2("alignment", 256)).otherwise("")
    path = new_work_dir(spark, "aligned")
    align(documents, definition, model).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "pairs"
    ).write.parquet(path)
    aligned = spark.read.parquet(path)
    support = link_support(aligned, pair_documents(aligned).checkpoint())
    none = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return aligned.drop("pairs").join(support, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", none("n_best"), none("count_sum"), "groups_sha256"
    )


def piece_file(folder: str | None = None) -> str:
    """The piece vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_alignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document aligned between the byte-level and the piece vocabulary."""
    with open(piece_file(), "rb") as file:
        model = file.read()
    return alignment_report(read_table(spark, source_dir, "documents"), read_definition(tokenizer_file()), model)
