"""Words of Arrow text columns as numpy arrays: positions, hashes, spans of words.

Every function works on the UTF-8 bytes of a whole column slice at once, so no
Python string is made per word.  Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import wraps
from hashlib import blake2b

import numpy as np
import pyarrow as pa

#: ASCII white space: space and the five control characters from tab to carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

SLICE_BYTES = 4 << 20
#: Spans are hashed in blocks of about so many bytes, since hashing takes many times their size.
HASH_BYTES = 1 << 18

#: Longer spans of bytes get a hash of their own kind, since sums of powers are equal for some
#: regular sequences of letters, whatever the number raised.
LONG_SPAN = 128

_BYTE_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _steps(step: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd number modulo 2**64, and of its inverse."""
    held = _powers.get(int(step))
    if held is None or len(held[0]) < n:
        size = max(n, 2 * len(held[0]) if held else 1 << 16)
        inverse = pow(int(step), -1, 1 << 64)
        both = []
        for base in (int(step), inverse):
            powers = np.full(size, base, np.uint64)
            powers[0] = 1
            both.append(np.multiply.accumulate(powers))
        held = _powers[int(step)] = (both[0], both[1])
    return held[0][:n], held[1][:n]


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """Give a task's memory back when it ends, since Spark keeps its Python processes for later tasks."""

    @wraps(run)
    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            _powers.clear()
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
            if trim:
                trim(0)

    return tidied


class SpanHasher:
    """Hash of any span of a sequence of numbers, from prefix sums."""

    def __init__(self, items: np.ndarray, step: np.uint64 = _WORD_STEP):
        powers, self.inverse = _steps(step, len(items) + 1)
        self.sums = np.zeros(len(items) + 1, np.uint64)
        np.cumsum(items * powers[: len(items)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each span [start, end); equal content gives equal hashes."""
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


@dataclass
class Words:
    """Words of a slice of texts; ``bounds[i]:bounds[i + 1]`` are those of text i."""

    hashes: np.ndarray
    bounds: np.ndarray

    def doc_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def starts_of(self, size: int) -> np.ndarray:
        """First words of all runs of ``size`` words that lie within one text."""
        ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return np.flatnonzero(np.arange(len(self.hashes)) + size <= ends)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; NULL counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_places(texts: pa.Array, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts, start and end of every word in them, and the bounds of each text's words.

    Words are the longest runs of bytes that are no separators; none spans two texts.
    """
    data, offsets = text_bytes(texts)
    kind = np.ones(256, bool)
    kind[list(separators)] = False
    inside = kind[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    first[cuts] = inside[cuts]
    before = cuts[cuts > 0] - 1
    last[before] = inside[before]
    starts = np.flatnonzero(first)
    return data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """One hash for each span of bytes; the spans are in order and don't overlap."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
    if fold_case:
        values[65:91] = values[97:123]
    found = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + HASH_BYTES, side="right")))
        spans = SpanHasher(values[data[starts[a] : ends[b - 1]]], _BYTE_STEP)
        found[a:b] = spans(starts[a:b] - starts[a], ends[a:b] - starts[a])
        a = b
    for i in np.flatnonzero(ends - starts > LONG_SPAN).tolist():
        span = data[starts[i] : ends[i]].tobytes()
        found[i] = int.from_bytes(blake2b(span.lower() if fold_case else span, digest_size=8).digest(), "little")
    return found


def find_words(texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False) -> Words:
    """Hashes of the words of each text.

    ``fold_case`` treats A-Z as a-z; other letters keep their case.
    """
    data, starts, ends, bounds = word_places(texts, separators)
    return Words(byte_hashes(data, starts, ends, fold_case), bounds)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, one row at least."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end
