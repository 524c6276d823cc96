"""Rule-based quality control with compression bands.

Repetitive text compresses far better than prose, and random characters
hardly at all. A document is kept when the zstandard ratio (compressed bytes
by bytes) of the whole text lies in the band for its length, and so do the
ratios of its fixed-size chunks but for a small share. Counts of words,
symbols, repeated lines and repeated word windows come along as plain rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.llm import tables
from daypulse.llm.wordarrays import BYTE_CODES, NOT_SPACE, RunHasher, Words, covered, found_in, mix, per_text, repeated, small_batches

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

# From this many bytes on, the whole-text ratio must lie within (low, high).
# Short texts carry the frame's overhead and have little to repeat.
BANDS = ((0, 0.0, 2.0), (200, 0.2, 1.0), (1_000, 0.15, 0.9), (10_000, 0.12, 0.85), (100_000, 0.1, 0.85))
CHUNK = 4_096
CHUNK_BAND = (0.12, 0.9)
MOST_ODD_CHUNKS = 0.25
LEVEL = 3

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, odd_chunks double, base_failed boolean, kept boolean"
)


def within(texts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes of one text."""
    return mix(hashes + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def base_counts(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Words, their code points, symbols, repeated lines and words in repeated windows of each text."""
    words = Words(texts)
    data, offsets = words.data, words.offsets
    code_points = NOT_SPACE[data] & ((data & 0xC0) != 0x80)
    at, hashes = words.windows(WINDOW)
    keys = within(words.text[at], hashes)
    in_repeats = covered(at[found_in(keys, repeated(keys))], WINDOW, len(words))

    # Lines end at a line feed or with the text; the space after each text ends its last line.
    closes = data == 0x0A
    closes[offsets[1:] - 1] = True
    end = np.flatnonzero(closes)
    start = np.concatenate([[0], end[:-1] + 1])[: len(end)]
    has_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[has_word], end[has_word]
    line_text = np.searchsorted(offsets, start, side="right") - 1
    _, first = np.unique(within(line_text, RunHasher(BYTE_CODES[data])(start, end)), return_index=True)
    again = np.ones(len(start), dtype=bool)
    again[first] = False
    return (
        words.counts,
        per_text(code_points, offsets),
        per_text(SYMBOLS[data], offsets),
        np.bincount(line_text[again], minlength=len(texts)),
        per_text(in_repeats, words.first),
    )


def compression(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Ratio of the whole text, and the share of its full chunks outside the chunk band."""
    if not text:
        return 1.0, 0.0
    whole = len(compressor.compress(text)) / len(text)
    chunks = [text[i : i + CHUNK] for i in range(0, len(text) - CHUNK + 1, CHUNK)] if len(text) > CHUNK else []
    odd = sum(not CHUNK_BAND[0] <= len(compressor.compress(c)) / CHUNK <= CHUNK_BAND[1] for c in chunks)
    return whole, odd / max(1, len(chunks))


def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    starts = np.array([b[0] for b in BANDS])
    low, high = np.array([b[1] for b in BANDS]), np.array([b[2] for b in BANDS])
    for batch in small_batches(batches, "text"):
        texts = batch.column("text")
        n_words, chars, symbols, lines, in_repeats = base_counts(texts)
        raw = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
        ratio, odd = np.array([compression(t, compressor) for t in raw]).T
        band = np.searchsorted(starts, [len(t) for t in raw], side="right") - 1
        failed = (n_words < LEAST_WORDS) | (100 * in_repeats > MOST_REPEATED_PERCENT * n_words)
        kept = ~failed & (ratio >= low[band]) & (ratio <= high[band]) & (odd <= MOST_ODD_CHUNKS)
        columns = [n_words, chars, symbols, lines, in_repeats, ratio, odd, failed, kept]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], names=["doc_id", *(c.split()[0] for c in SCHEMA.split(", "))])


def quality_rules(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Judge every document by plain counts and compression bands.

    One row per input row: the id and the columns of ``SCHEMA``. A null or
    empty text has no words, so it fails the base rules. Repeated rows are
    judged alike; other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(judge, f"doc_id long, {SCHEMA}")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rules over every document of the ``documents`` table."""
    return quality_rules(tables.read(spark, tables_dir, "documents"))
