"""Word and shingle hashes of Arrow text columns, computed on whole batches.

Document operators need the words of every text, but not as Python strings:
equality is enough, and a 64-bit hash carries it. The functions here work on
the UTF-8 buffer of an Arrow column with numpy, so a task reads each byte a few
times and creates no object per word. Batches are cut into slices of about one
megabyte, which bounds a task's memory however long the batch is; a single text
above that size is a slice of its own.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
# One random 64-bit value per byte value.
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def byte_table(members: bytes) -> np.ndarray:
    """A lookup table over byte values that is true for ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


# Tab to carriage return and the space: the separators of plain words.
WORD_BYTES = ~byte_table(bytes([9, 10, 11, 12, 13, 32]))
# ASCII letters and digits, and every byte of longer characters.
_LETTER_BYTES = byte_table(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256)))


@cache
def _separators() -> np.ndarray:
    """A lookup table over code points that is true for all but letters, marks and numbers."""
    return np.array([unicodedata.category(chr(i))[0] not in "LMN" for i in range(sys.maxunicode + 1)])


def letter_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes of a UTF-8 text belong to letters, marks or numbers: words without their punctuation."""
    inside = _LETTER_BYTES[data]
    for first, end, more in ((0xC2, 0xE0, 1), (0xE0, 0xF0, 2), (0xF0, 0xF5, 3)):
        at = np.flatnonzero((data >= first) & (data < end))
        at = at[at + more < len(data)]
        point = data[at].astype(np.int64) & (0x3F >> more)
        for i in range(1, more + 1):
            point = point << 6 | data[at + i] & 0x3F
        at = at[_separators()[np.minimum(point, sys.maxunicode)]]
        for i in range(more + 1):
            inside[at + i] = False
    return inside


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any of them can be compared by size."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


@dataclass
class TextSlice:
    """Consecutive texts of a column: their bytes and where each text starts."""

    data: np.ndarray
    offsets: np.ndarray
    first_row: int

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of true bytes as starts and ends, and each text's first run.

        A run never reaches over the border of a text. The third array has one
        entry more than there are texts.
        """
        before = np.zeros(len(inside), bool)
        before[1:] = inside[:-1]
        after = np.zeros(len(inside), bool)
        after[:-1] = inside[1:]
        before[self.offsets[:-1][self.offsets[:-1] < len(inside)]] = False
        after[self.offsets[1:][self.offsets[1:] > 0] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes of each span; equal spans have equal hashes.

        Spans come in order and don't overlap. Each byte's value is multiplied
        by a random number for its place in the span, so no pattern of letters
        makes two spans collide more often than chance does.
        """
        if not len(starts):
            return np.zeros(0, np.uint64)
        first = starts[0]
        place = np.arange(first, len(self.data)) - np.repeat(starts, np.diff(starts, append=len(self.data)))
        total = np.zeros(len(place) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data[first:]] * _place_values(len(self.data))[place], out=total[1:])
        return mix(total[ends - first] - total[starts - first] + (ends - starts).astype(np.uint64) * _ODD)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each text has."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[self.offsets])


@lru_cache(maxsize=1)
def _usual_place_values() -> np.ndarray:
    return np.random.default_rng(21).integers(0, (1 << 64) - 1, 2 * SLICE_BYTES, dtype=np.uint64, endpoint=True)


def _place_values(n: int) -> np.ndarray:
    """A random number for each of at least ``n`` places, always the same ones; kept for slices of usual size."""
    if n <= 2 * SLICE_BYTES:
        return _usual_place_values()
    return np.random.default_rng(21).integers(0, (1 << 64) - 1, n, dtype=np.uint64, endpoint=True)


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices; a null text counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    buffers = texts.buffers()
    bounds = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + slice_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield TextSlice(data[bounds[row] : bounds[last]], bounds[row : last + 1] - bounds[row], row)
        row = last


def rows_of(first: np.ndarray) -> np.ndarray:
    """The text that each item belongs to, from each text's first item."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def repeats(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the values that a row holds twice or more, and of those equal to an earlier one."""
    both = mix(keys ^ (rows.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F))
    order = np.argsort(both, kind="stable")
    same = both[order][1:] == both[order][:-1]
    often, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    often[order[1:][same]] = True
    often[order[:-1][same]] = True
    return often, later


def shingle_hashes(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words inside a text, and each text's first run.

    Texts with fewer than ``n`` words have none.
    """
    counts = np.maximum(np.diff(first) - n + 1, 0)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    if not firsts[-1]:
        return np.zeros(0, np.uint64), firsts
    size = len(words) - n + 1
    rolled = np.zeros(size, np.uint64)
    for i in range(n):
        rolled = rolled * _ODD + words[i : i + size]
    at = np.repeat(first[:-1] - firsts[:-1], counts) + np.arange(firsts[-1])
    return mix(rolled[at]), firsts


def normal_shingles(texts: pa.Array, n: int) -> Iterator[tuple[TextSlice, np.ndarray, np.ndarray]]:
    """Per slice: hashes of the runs of ``n`` lower-case words without punctuation."""
    import pyarrow.compute as pc

    for part in slices(pc.utf8_lower(texts)):
        starts, ends, first = part.spans(letter_bytes(part.data))
        yield part, *shingle_hashes(part.hashes(starts, ends), first, n)
