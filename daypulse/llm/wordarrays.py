"""Words of many texts as numpy arrays.

A batch of texts becomes one byte buffer; words are byte ranges in it, and
every run of words or bytes has a 64-bit hash that costs the same at any
length (prefix sums of a polynomial). Nothing here loops over rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
NO_ID = np.iinfo(np.int64).max  # stands for a null document id: after every other

SPACES = bytes([0x20, *range(0x09, 0x0E)])
# Byte classes as look-up tables: bytes of UTF-8 texts that belong to a word.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[list(SPACES)] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)  # ASCII letters and digits, and everything beyond ASCII
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

CACHED = 1 << 14  # values worked on at a time where many steps follow one another

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    out = np.empty_like(x)
    for low in range(0, len(x), CACHED):  # a piece at a time, which stays in the processor's cache
        part, mixed = x[low : low + CACHED], out[low : low + CACHED]
        np.bitwise_xor(part, part >> U64(30), out=mixed)
        mixed *= U64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> U64(27)
        mixed *= U64(0x94D049BB133111EB)
        mixed ^= mixed >> U64(31)
    return out


BYTE_CODES = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))


_TABLES: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """At least ``n`` powers of ``base``; the longest table so far is kept."""
    if len(_TABLES.get(base, ())) < n:
        out = np.full(1 << max(20, int(n).bit_length()), base, dtype=U64)
        out[0] = 1
        _TABLES[base] = np.multiply.accumulate(out)
    return _TABLES[base]


class RunHasher:
    """Hashes of runs ``values[start:end]`` of one 64-bit sequence."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.zeros(n + 1, dtype=U64)
        np.cumsum(values * _powers(_BASE, n + 1)[:n], out=self.sums[1:])
        self.inverse = _powers(_INVERSE, n + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        run = (self.sums[end] - self.sums[start]) * self.inverse[start]
        return mix(run + (end - start).astype(U64) * U64(0xD6E8FEB86659FD93))


def rolling_hash(values: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` values."""
    if len(values) < n:
        return np.zeros(0, dtype=U64)
    sums = np.zeros(len(values) + 1, dtype=U64)
    np.cumsum(values * _powers(_BASE, len(values))[: len(values)], out=sums[1:])
    runs = sums[n:] - sums[:-n]
    runs *= _powers(_INVERSE, len(values))[: len(runs)]
    return mix(runs)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts as one buffer, a space after each, and the offset of each text (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    spaced = pc.binary_join_element_wise(texts, pa.scalar(b"", pa.large_binary()), pa.scalar(b" ", pa.large_binary()))
    if len(spaced) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(spaced.buffers()[1], dtype=np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
    data = np.frombuffer(spaced.buffers()[2], dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """Words of a batch of texts: maximal runs of ``word_bytes``, compared after ``fold``.

    ``start`` and ``end`` are byte ranges in ``data``; the words of text ``i``
    are ``first[i]:first[i + 1]``; ``text`` is the text of each word.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray = NOT_SPACE, fold: np.ndarray | None = None):
        self.data, self.offsets = text_bytes(texts)
        inside = np.zeros(len(self.data) + 1, dtype=np.int8)
        inside[1:] = word_bytes[self.data]
        edge = np.diff(inside)
        self.start = np.flatnonzero(edge == 1)
        self.end = np.flatnonzero(edge == -1)
        self.first = np.searchsorted(self.start, self.offsets)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(self.counts)), self.counts)
        codes = BYTE_CODES if fold is None else BYTE_CODES[fold]
        self.hash = RunHasher(codes[self.data])(self.start, self.end)

    def __len__(self) -> int:
        return len(self.start)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words within one text."""
        at = np.arange(max(0, len(self) - n + 1))
        at = at[at + n <= self.first[self.text[at] + 1]]
        return at, RunHasher(self.hash)(at, at + n)


def sliding_min(values: np.ndarray, n: int) -> np.ndarray:
    """Minimum of each run of ``n`` values."""
    width = 1
    while width * 2 <= n:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = n - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def covered(at: np.ndarray, n: int | np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a run of ``n`` that starts at one of ``at``."""
    steps = np.bincount(at, minlength=size + 1) - np.bincount(at + n, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` within each text."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[first[1:]] - sums[first[:-1]]


def group_starts(sorted_keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    if not len(sorted_keys):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]))


def repeated(keys: np.ndarray) -> np.ndarray:
    """The keys that occur more than once, sorted."""
    keys = np.sort(keys)
    return keys[1:][(keys[1:] == keys[:-1]) & np.concatenate([[True], keys[1:-1] != keys[:-2]])] if len(keys) > 1 else keys[:0]


def found_in(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which of the well-mixed ``keys`` are in the sorted array ``among``."""
    out = np.zeros(len(keys), dtype=bool)
    if len(among):
        # A bitmap over the top bits rules out most keys before the binary search.
        bits = U64(64 - max(16, int(len(among)).bit_length() + 3))
        bitmap = np.zeros(1 << int(U64(64) - bits), dtype=bool)
        bitmap[among >> bits] = True
        maybe = np.flatnonzero(bitmap[keys >> bits])
        place = np.minimum(np.searchsorted(among, keys[maybe]), len(among) - 1)
        out[maybe] = among[place] == keys[maybe]
    return out


def ids_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Document ids as integers; a null id counts as larger than every other."""
    return pc.fill_null(column.cast(pa.int64()), NO_ID).to_numpy()


def small_batches(batches, text: str, limit: int = 1 << 20):
    """Slice record batches so that their texts take about ``limit`` bytes; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            if end > begin:
                yield batch.slice(begin, end - begin)
