"""Remove passages that an earlier document has, by seed and extend.

Winnowing picks seeds: of the six-word runs in a window of 13 words, the one
with the smallest hash. Documents are joined on their seeds; a seed that only
one text has ends the search there. Around shared seeds, matches are extended
to both sides as far as windows of 13 words agree, and overlapping ones
merge into maximal repeats. A window's words go where a document with a
smaller id has the same window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.llm import tables
from daypulse.llm.textblocks import KEYS, TextBlocks, column, is_copy, keys_of, least_by_key, messages, of_kind, runs_by_text
from daypulse.llm.wordarrays import NO_ID, RunHasher, Words, covered, found_in, group_starts, per_text, repeated, sliding_min

WINDOW = 13
SEED = 6

SHARED_SEED, EARLIER_WINDOW = 1, 2

RESULT = "doc_id long, n_words long, n_removed long, repeats array<struct<first: int, last: int>>, kept_text string"


def seeded_windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and seed of every window."""
    at, _ = words.windows(WINDOW)
    if not len(at):
        return at, np.zeros(0, np.uint64)
    begin = np.arange(len(words) - SEED + 1)
    return at, sliding_min(RunHasher(words.hash)(begin, begin + SEED), WINDOW - SEED + 1)[at]


def send_seeds(texts: pa.Table, sent: pa.Table) -> pa.Table:
    _, seeds = seeded_windows(Words(texts.filter(pa.array(~is_copy(texts, sent))).column("text")))
    seeds = np.unique(seeds[group_starts(seeds)])
    return keys_of(texts, seeds)


def join_seeds(rows: pa.Table) -> pa.Table:
    """Tell each block which of its seeds another block has too."""
    block, keys = column(rows, "block"), column(rows, "key")
    shared = found_in(keys.view(np.uint64), repeated(keys.view(np.uint64)))
    return messages(block[shared], SHARED_SEED, keys[shared])


def send_windows(texts: pa.Table, sent: pa.Table) -> pa.Table:
    """Extend shared seeds: the windows around them, each with the first document that has it."""
    own = texts.filter(pa.array(~is_copy(texts, sent)))
    words = Words(own.column("text"))
    at, seeds = seeded_windows(words)
    at = at[found_in(seeds, np.sort(column(of_kind(sent, SHARED_SEED), "key").view(np.uint64)))]
    keys, first = least_by_key(RunHasher(words.hash)(at, at + WINDOW), column(own, "doc")[words.text[at]])
    return keys_of(texts, keys, first)


def join_windows(rows: pa.Table) -> pa.Table:
    """Tell each block of the windows that a smaller document elsewhere has."""
    keys, docs = column(rows, "key"), column(rows, "value")
    distinct, first = least_by_key(keys, docs)
    earliest = first[np.searchsorted(distinct, keys)]
    later = earliest < docs
    return messages(column(rows, "block")[later], EARLIER_WINDOW, keys[later], earliest[later])


def remove(texts: pa.Table, sent: pa.Table) -> pa.Table:
    """Mark repeated windows, merge them, and keep the other words."""
    words, docs, copy = Words(texts.column("text")), column(texts, "doc"), is_copy(texts, sent)
    at, keys = words.windows(WINDOW)
    from_copy = copy[words.text[at]]
    gone = [at[from_copy]]
    at, keys = at[~from_copy], keys[~from_copy]
    far = of_kind(sent, EARLIER_WINDOW)
    far_keys, far_first = least_by_key(column(far, "key").view(np.uint64), column(far, "value"))
    maybe = found_in(keys, repeated(keys)) | found_in(keys, far_keys)
    at, keys = at[maybe], keys[maybe]
    own = docs[words.text[at]]
    near_keys, near_first = least_by_key(np.concatenate([keys, far_keys]), np.concatenate([own, far_first]))
    gone.append(at[near_first[np.searchsorted(near_keys, keys)] < own])
    removed = covered(np.concatenate(gone), WINDOW, len(words))
    return pa.table({
        "doc_id": pa.array(docs, mask=docs == NO_ID), "n_words": words.counts, "n_removed": per_text(removed, words.first),
        "repeats": runs_by_text(removed, words.first), "kept_text": joined_words(words, ~removed),
    })


def joined_words(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, one space between them."""
    place = np.flatnonzero(kept)
    last = np.concatenate([words.text[place][1:] != words.text[place][:-1], [True]])[: len(place)]
    steps = np.zeros(len(words.data) + 2, dtype=np.int8)
    steps[words.start[place]] = 1
    steps[words.end[place] + ~last] -= 1
    inside = np.cumsum(steps[: len(words.data)], dtype=np.int8) > 0
    data = words.data.copy()
    data[words.end[place]] = 0x20
    offsets = np.concatenate([[0], np.cumsum(per_text(inside, words.offsets))]).astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[inside]))


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every 13-word window that a document with a smaller id also has.

    Words are what stands between ASCII white space. Returns a row per input
    row: ``doc_id, n_words, n_removed, repeats`` (first and last word of each
    removed run, from 0) and ``kept_text``. What to remove is judged on the
    input alone. Null and empty texts have no words. Rows with equal ids take
    nothing from each other; a null id counts as larger than every other.
    """
    blocks = TextBlocks(docs, doc_id, text)
    seeds = blocks.meet(blocks.run(send_seeds, None, KEYS), join_seeds)
    windows = blocks.meet(blocks.run(send_windows, seeds, KEYS), join_windows)
    return blocks.run(remove, windows, RESULT)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without repeated passages."""
    rows = remove_repeated_passages(tables.read(spark, tables_dir, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
