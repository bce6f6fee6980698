"""BPE encoding and decoding of text columns by prefix-sharing trie traversal.

A byte-pair encoding has a property that makes prefixes shareable: a sequence
of tokens is the encoding of its text exactly when every two neighbours stay
apart when their joined bytes are encoded alone. So the encoding of a word's
prefix is fixed by its last token, and that token is the only one that ends the
prefix and stands next to the last token of what comes before it.

The distinct new words of a batch are sorted, which is the depth-first order of
their trie. Going from one word to the next keeps the last tokens of the prefix
that both share and finds them for the new letters only; the encoding of a word
is read back from its end. Encoded words are kept by their hash for the texts
that follow, and texts are put together from them with numpy.

Results equal those of the public ``tokenizers`` library for byte-level BPE
files, special tokens inside a text included. Null texts count as empty.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.labelled import read_table
from reelhouse.llm.words import SLICE_BYTES, TextSlice, slices

# How byte-level BPE files split a text before merging: contractions, words, numbers, other signs, space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words and pairs of tokens that a worker remembers; beyond them it starts afresh.
KEPT_WORDS = 1_500_000
KEPT_PAIRS = 300_000
ROUND_TRIP = "ids array<int>, text string"

_OTHER, _LETTER, _DIGIT, _SPACE = range(4)


def _byte_letters() -> dict[str, int]:
    """The letter that a vocabulary file writes for each byte value.

    Visible Latin-1 characters stand for themselves, other bytes for the
    characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _byte_kinds() -> tuple[np.ndarray, np.ndarray]:
    """The kind of each byte, and the bytes whose kind depends on more than themselves.

    Latin letters take two bytes, the first from C3 to C9; both count as letters.
    """
    kinds = np.full(256, _OTHER, np.uint8)
    kinds[[*range(65, 91), *range(97, 123), *range(128, 256)]] = _LETTER
    kinds[48:58] = _DIGIT
    kinds[[9, 10, 11, 12, 13, 32]] = _SPACE
    unclear = np.zeros(256, bool)
    unclear[[*range(28, 32), 0xC2, *range(0xCA, 256)]] = True
    return kinds, unclear


_KINDS, _UNCLEAR = _byte_kinds()


class Codec:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, definition: str, kept_words: int = KEPT_WORDS):
        self.kept_words = kept_words
        spec = json.loads(definition)
        letters = _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        model = spec["model"]
        self.ids = {raw(token): number for token, number in model["vocab"].items()}
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ranks, self.halves = {}, {}
        for rank, (a, b) in enumerate(merges):
            pair = self.ids[raw(a)], self.ids[raw(b)]
            self.ranks[pair] = rank
            self.halves.setdefault(self.ids[raw(a + b)], (*pair, rank))
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.split = regex.compile(SPLIT_PATTERN)
        self.split_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        # Tokens that merging never yields, since some of their letters would join otherwise.
        self.usable = {token: n for token, n in self.ids.items() if n not in self.halves or self._stay_apart(*self.halves[n])}
        self.beginnings = {token[:i] for token in self.usable for i in range(len(token) + 1)}
        self.states: dict[bytes, tuple[bytes, dict, tuple]] = {}
        self.apart: dict[int, bool] = {}
        table = {number: token for token, number in self.ids.items()}
        table |= {number: content.encode() for content, number in self.special.items()}
        pieces = [table.get(i, b"") for i in range(max(table) + 1)]
        self.lengths = np.array([len(p) for p in pieces], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(pieces), np.uint8)
        self._forget()

    def _forget(self) -> None:
        """Drop all known words but the special tokens, which no ordinary word equals."""
        contents = pa.array(list(self.special), pa.string())
        hashes = [part.hashes(part.offsets[:-1], part.offsets[1:]) for part in slices(contents)]
        self.known = np.concatenate([np.zeros(0, np.uint64), *hashes])
        self.first = np.arange(len(self.known))
        self.count = np.ones(len(self.known), np.int64)
        self.tokens = np.array(list(self.special.values()), np.int32)
        order = np.argsort(self.known)
        self.known, self.first, self.count = self.known[order], self.first[order], self.count[order]

    def _stay_apart(self, left: int, right: int, before: int = 1 << 60) -> bool:
        """Whether no letters of two neighbouring tokens merge across their border before the rank ``before``.

        Going back in time, the token merged last falls into its halves; of these
        the one at the border remains. A merge across the border happens if its
        rank comes before those of the merges that take either side away.
        """
        left_gone, right_gone = before, before
        while True:
            rank = self.ranks.get((left, right))
            if rank is not None and rank < left_gone and (rank <= right_gone if right_gone < before else rank < before):
                return False
            of_left, of_right = self.halves.get(left), self.halves.get(right)
            if of_left and (not of_right or of_left[2] >= of_right[2]):
                left, left_gone = of_left[1], of_left[2]
            elif of_right:
                right, right_gone = of_right[0], of_right[2]
            else:
                return True

    def _state(self, text: bytes) -> tuple[bytes, dict, tuple]:
        """The longest end of ``text`` that begins some token, where reading on leads, and the tokens that end here."""
        while text not in self.beginnings:
            text = text[1:]
        state = self.states.get(text)
        if state is None:
            ends = tuple((len(text) - i, self.usable[text[i:]]) for i in range(len(text)) if text[i:] in self.usable)
            state = self.states[text] = (text, {}, ends)
        return state

    def _learn(self, words: list[bytes]) -> tuple[list[int], list[int]]:
        """Encode sorted distinct words, depth first along their trie; how many ids each has, and all ids."""
        apart = self.apart
        counts, ids = [], []
        before, last, begin, path = b"", [-1], [0], [self._state(b"")]
        for word in words:
            size, shared = len(word), 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], begin[shared + 1 :], path[shared + 1 :]
            state = path[shared]
            for end in range(shared + 1, size + 1):
                letter = word[end - 1]
                onward = state[1].get(letter)
                if onward is None:
                    onward = state[1][letter] = self._state(state[0] + word[end - 1 : end])
                state = onward
                for length, token in state[2]:
                    start = end - length
                    if start:
                        pair = last[start] << 32 | token
                        fits = apart.get(pair)
                        if fits is None:
                            if len(apart) >= KEPT_PAIRS:
                                apart.clear()
                            fits = apart[pair] = self._stay_apart(last[start], token)
                        if not fits:
                            continue
                    last.append(token)
                    begin.append(start)
                    path.append(state)
                    break
                else:
                    raise ValueError(f"the vocabulary cannot encode {word[:end]!r}")
            found = []
            while size:
                found.append(last[size])
                size = begin[size]
            counts.append(len(found))
            found.reverse()
            ids += found
            before = word
        return counts, ids

    def _borders(self, part: TextSlice) -> np.ndarray:
        """Where the words of a slice start, for every text by rules on neighbouring bytes.

        Texts with signs whose kind the bytes alone don't tell are split by the
        pattern itself.
        """
        data, n = part.data, len(part.data)
        kind = _KINDS[data]
        border = np.zeros(n + 3, bool)
        border[1:n] = kind[1:] != kind[:-1]
        text_start = np.zeros(n + 3, bool)
        text_start[part.offsets] = True
        after_space = np.flatnonzero((kind[1:] != _SPACE) & (kind[:-1] == _SPACE) & ~text_start[1:n]) + 1
        border[after_space - 1] = True
        border[after_space] = data[after_space - 1] != 32
        border |= text_start
        quote = np.flatnonzero((data == 39) & border[:n])
        if len(quote):
            following = np.zeros(n + 3, np.uint8)
            following[:n] = data
            one, two = following[quote + 1], following[quote + 2]
            short = np.isin(one, list(b"stmd")) & ~text_start[quote + 1]
            long = (((one == 114) | (one == 118)) & (two == 101) | (one == 108) & (two == 108)) & ~text_start[quote + 1] & ~text_start[quote + 2]
            for chosen, length in ((quote[short], 2), (quote[long], 3)):
                border[chosen + 1] = False
                border[chosen + length] = True
        unclear = _UNCLEAR[data]
        unclear[1:] |= (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))
        texts = part.per_text(unclear) > 0
        for special in self.special:
            texts |= self._holding(part, special.encode())
        for i in np.flatnonzero(texts):
            low, high = part.offsets[i], part.offsets[i + 1]
            text = data[low:high].tobytes().decode()
            words, at = [], 0
            for mark in self.split_special.finditer(text):
                words += [*self.split.findall(text[at : mark.start()]), mark[0]]
                at = mark.end()
            words += self.split.findall(text[at:])
            border[low:high] = False
            border[low + np.cumsum([0, *(len(w.encode()) for w in words)])[:-1].astype(np.int64)] = True
        return np.flatnonzero(border[:n])

    @staticmethod
    def _holding(part: TextSlice, mark: bytes) -> np.ndarray:
        """Which texts of a slice hold ``mark``."""
        whole, found, at = part.data.tobytes(), np.zeros(part.rows, bool), -1
        while (at := whole.find(mark, at + 1)) >= 0:
            found[np.searchsorted(part.offsets, at, "right") - 1] = True
        return found

    def _encode_slice(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice in a row, and how many each text has."""
        starts = self._borders(part)
        ends = np.append(starts[1:], len(part.data))[: len(starts)]
        hashes = part.hashes(starts, ends)
        distinct, example, word = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > self.kept_words:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != distinct) if len(self.known) else np.arange(len(distinct))
        if len(new):
            whole = part.data.tobytes()
            words = sorted((whole[starts[i] : ends[i]], n) for n, i in zip(new.tolist(), example[new].tolist()))
            counts, ids = self._learn([w for w, _ in words])
            order = np.argsort([n for _, n in words])
            counts = np.array(counts, np.int64)
            first = len(self.tokens) + np.cumsum(counts) - counts
            self.known = np.insert(self.known, at[new], distinct[new])
            self.first = np.insert(self.first, at[new], first[order])
            self.count = np.insert(self.count, at[new], counts[order])
            self.tokens = np.concatenate([self.tokens, np.array(ids, np.int32)])
            at = np.searchsorted(self.known, distinct)
        counts, firsts = self.count[at][word], self.first[at][word]
        ends = np.cumsum(counts)
        ids = self.tokens[np.repeat(firsts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.diff(np.append(0, ends)[np.searchsorted(starts, part.offsets)])

    def encode_slices(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Token ids of every text, a slice of texts at a time, so that memory does not grow with their number."""
        for part in slices(texts, SLICE_BYTES // 2):
            ids, sizes = self._encode_slice(part)
            yield pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(ids))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of every text."""
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *self.encode_slices(texts)])

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of every list of ids; bytes that are no UTF-8 become the replacement character."""
        out = []
        for i in range(len(ids)):
            own = np.asarray(ids[i].values) if ids[i].is_valid else np.zeros(0, np.int32)
            lengths = self.lengths[own]
            ends = np.cumsum(lengths)
            at = np.repeat(self.starts[own] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
            out.append(self.flat[at].tobytes().decode("utf-8", "replace"))
        return pa.array(out, pa.string())


@lru_cache(maxsize=1)
def _codec(definition: str) -> Codec:
    """One codec for each worker process, kept between tasks with the words it knows."""
    return Codec(definition)


def read_definition(path: str) -> str:
    """The tokenizer file's text; tasks get it from here and need no file of their own."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(text: Column | str, definition: str) -> Column:
    """Token ids of each text."""

    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from _codec(definition).encode_slices(texts)

    return F.arrow_udf(encoded, "array<int>")(text)


def decode(ids: Column | str, definition: str) -> Column:
    """The text that each list of token ids stands for."""

    def decoded(lists: pa.Array) -> pa.Array:
        return _codec(definition).decode(lists)

    return F.arrow_udf(decoded, "string")(ids)


def round_trip(text: Column | str, definition: str) -> Column:
    """``struct<ids, text>``: each text's token ids and what they decode to, in one pass."""

    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for ids in _codec(definition).encode_slices(texts):
                yield pa.StructArray.from_arrays([ids, _codec(definition).decode(ids)], ["ids", "text"])

    return F.arrow_udf(both, ROUND_TRIP)(text)


def token_digests(documents: DataFrame, definition: str) -> DataFrame:
    """Per document: how many tokens, and SHA-256 digests of the ids and of the decoded text."""
    coded = documents.select("doc_id", round_trip("text", definition).alias("r"))
    return coded.select(
        "doc_id",
        F.size("r.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("r.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("r.text"), 256).alias("decoded_sha256"),
    )


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded and decoded again, with digests to compare runs and tokenizers."""
    return token_digests(read_table(spark, source_dir, "documents"), read_definition(tokenizer_file()))
