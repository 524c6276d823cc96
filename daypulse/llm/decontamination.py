"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

Every run of ten words of a benchmark item is a test string (an item with
fewer words is one string). The search treats words as letters. A shift table
says, for each block of up to three words, how far the search may jump before
a test string can end; blocks that end a test string lead to the bucket of
strings with that ending, and comparing the words one by one confirms an
occurrence. Most positions of a clean text are never looked at.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.llm import tables
from daypulse.llm.wordarrays import ALPHANUMERIC, LOWER, U64, Words, covered, found_in, mix, per_text, small_batches

WINDOW = 10
BLOCK = 3
# Benchmark text searched for in one pass; the tables built from it are what a pass broadcasts.
PASS_BYTES = 16 << 20

HITS = "doc_id long, n_words long, hits array<int>, items array<string>"


def block_hash(words: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that end at each position."""
    out = words[end - size + 1]
    for back in range(size - 2, -1, -1):
        out = mix(out * U64(0x9E3779B97F4A7C15) + words[end - back])
    return out


class StringTables:
    """Shift table and suffix buckets for test strings of one length."""

    def __init__(self, strings: np.ndarray, owners: np.ndarray):
        """strings: one row of word hashes each; owners: the item of each."""
        self.length = m = strings.shape[1]
        self.block = b = min(BLOCK, m)
        self.strings, group = np.unique(strings, axis=0, return_inverse=True)
        order = np.argsort(group.ravel(), kind="stable")
        self.owners = owners[order]
        self.owner_from = np.searchsorted(group.ravel()[order], np.arange(len(self.strings) + 1))

        flat, n = self.strings.ravel(), len(self.strings)
        ends = np.arange(b - 1, m)
        blocks = block_hash(flat, (np.arange(n)[:, None] * m + ends).ravel(), b)
        shifts = np.tile(m - 1 - ends, n)
        order = np.lexsort((shifts, blocks))
        self.blocks, at = np.unique(blocks[order], return_index=True)
        self.shift = shifts[order][at]

        last = block_hash(flat, np.arange(n) * m + m - 1, b)
        self.bucket = np.argsort(last, kind="stable")
        self.bucket_from = np.searchsorted(last[self.bucket], self.blocks, side="left")
        self.bucket_to = np.searchsorted(last[self.bucket], self.blocks, side="right")

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and string of every occurrence."""
        m, step = self.length, self.length - self.block + 1
        # Each text is searched in lanes as long as the largest jump, all lanes at once.
        lanes = np.maximum(0, -(-(words.counts - m + 1) // step))
        text = np.repeat(np.arange(len(lanes)), lanes)
        lane = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = words.first[text] + m - 1 + lane * step
        stop = np.minimum(at + step, words.first[text + 1])
        found_at, found_block = [], []
        while len(at):
            keys = block_hash(words.hash, at, self.block)
            known = np.flatnonzero(found_in(keys, self.blocks))
            place = np.searchsorted(self.blocks, keys[known])
            jump = np.full(len(at), step)
            jump[known] = self.shift[place]
            ending = self.shift[place] == 0
            found_at.append(at[known[ending]])
            found_block.append(place[ending])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        if not found_at:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return self._confirm(words.hash, np.concatenate(found_at) - m + 1, np.concatenate(found_block))

    def _confirm(self, words: np.ndarray, at: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = self.bucket_to[block] - self.bucket_from[block]
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        string = self.bucket[np.repeat(self.bucket_from[block], size) + within]
        at = np.repeat(at, size)
        for k in range(self.length):
            same = words[at + k] == self.strings[string, k]
            at, string = at[same], string[same]
        return at, string


def string_tables(texts: pa.Array, window: int) -> list[StringTables]:
    """Tables for the test strings of some items, one for each length."""
    words = Words(texts, ALPHANUMERIC, LOWER)
    at, _ = words.windows(window)
    groups = {window: (at, words.text[at])} if len(at) else {}
    for length in np.unique(words.counts[(words.counts > 0) & (words.counts < window)]).tolist():
        items = np.flatnonzero(words.counts == length)
        groups[length] = (words.first[items], items)
    return [StringTables(words.hash[at[:, None] + np.arange(m)], owners) for m, (at, owners) in groups.items()]


def search(batches: Iterable[pa.RecordBatch], sets: list[StringTables], item_ids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        words = Words(batch.column("text"), ALPHANUMERIC, LOWER)
        hit, pairs = np.zeros(len(words), dtype=bool), []
        for strings in sets:
            at, string = strings.occurrences(words)
            hit |= covered(at, strings.length, len(words))
            size = strings.owner_from[string + 1] - strings.owner_from[string]
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            owner = strings.owners[np.repeat(strings.owner_from[string], size) + within]
            pairs.append(np.stack([np.repeat(words.text[at], size), owner], axis=1))
        pairs = np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 2), np.int64)
        place = np.flatnonzero(hit)
        lists = [
            pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(per_text(hit, words.first))]).astype(np.int32),
                (place - words.first[words.text[place]]).astype(np.int32),
            ),
            pa.ListArray.from_arrays(
                np.searchsorted(pairs[:, 0], np.arange(batch.num_rows + 1)).astype(np.int32),
                pa.array(item_ids[pairs[:, 1]].tolist(), pa.string()),
            ),
        ]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.counts), *lists], names=["doc_id", "n_words", "hits", "items"])


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
    item_text: str = "text", window: int = WINDOW, pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Find the benchmark items whose test strings occur in each document.

    Returns a row per document: ``doc_id``, ``n_words``, ``hits`` (places of
    the words inside occurrences, from 0) and ``items`` (distinct item ids as
    strings, sorted). Null and empty texts have no words and match nothing. Items
    without an id are searched for, but not listed. A benchmark larger than
    ``pass_bytes`` is searched for in several passes over the documents, each
    with a part of the items, so that what a pass broadcasts stays bounded.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = []
    n = 1 + size // pass_bytes
    for part in range(n):
        some = items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == part).toArrow()
        ids = np.array(some.column("id").to_pylist(), dtype=object)
        shared = spark.sparkContext.broadcast((string_tables(some.column("text"), window), ids))
        passes.append(rows.mapInArrow(lambda batches, shared=shared: search(batches, *shared.value), HITS))
    if n > 1:
        found = reduce(DataFrame.union, passes).groupBy("doc_id").agg(
            F.first("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"), F.flatten(F.collect_list("items")).alias("items")
        )
        ids = rows.select(F.col("doc_id").alias("id"))
        found = ids.join(found, ids.id.eqNullSafe(found.doc_id)).drop("id")
    else:
        found = passes[0]
    return found.select(
        "doc_id", "n_words", F.array_sort(F.array_distinct("hits")).alias("hits"),
        F.array_sort(F.array_distinct(F.array_compact("items"))).alias("items"),
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats ``benchmark`` items, and which ones."""
    found = find_benchmark_text(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )
