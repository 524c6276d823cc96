"""Remove byte strings that an earlier document has, with suffix arrays.

A string of 50 bytes belongs to the shard named by its smallest 16-byte hash,
so all its occurrences meet in one shard, and neighbouring strings mostly go
there together, as one piece of text. Only shards that two documents reach are built. A passage
in a large part of all documents would make a shard that no task can hold; such a shard is
divided, so that every string has one of its own. A shard
sorts all suffixes of its pieces by induced sorting; where common
prefixes of neighbours reach 50 bytes, the same string occurs again, and every
occurrence but those of the smallest document is removed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.llm import tables
from daypulse.llm.suffixarray import common_prefixes, suffix_array
from daypulse.llm.textblocks import KEYS, TextBlocks, column, is_copy, keys_of, least_by_key, messages, of_kind, runs_by_text, spans
from daypulse.llm.wordarrays import BYTE_CODES, NO_ID, RunHasher, found_in, group_starts, per_text, repeated, rolling_hash, sliding_min, text_bytes

LENGTH = 50
SEED = 16
SHARD_BYTES = 1 << 20
LARGE_SHARD = 4 << 20  # bytes; a suffix array takes about a hundred times as much memory
SIZE_UNIT = 1 << 10
UNUSED_BITS = np.uint64(16)  # of the hash that names a shard; two shards that fall together only share an array

SHARED_SHARD, REMOVED, SHARED_STRING = 1, 2, 3

NONE = np.zeros(0, np.uint64)

# A piece, or a range without text that is already known to be repeated.
PIECES = "key long, row long, doc long, range long, piece binary"
GONE = "key long, value long, size long"  # row key, id and range
RESULT = "doc_id long, n_bytes long, n_removed long, repeats array<struct<first: int, last: int>>, kept binary"


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of the given ranges, one after another."""
    return np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)


def packed(at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Ranges as one number each; a text has fewer than 2 ** 31 bytes."""
    return at << 32 | size


def unpacked(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return places >> 32, places & 0xFFFFFFFF


class Pieces:
    """Runs of 50-byte strings of one text that belong to one shard; in a ``large`` shard, every string is its own."""

    def __init__(self, texts: pa.Table, large: np.ndarray):
        self.data, self.offsets = text_bytes(texts.column("text"))
        strings = np.maximum(0, np.diff(self.offsets) - LENGTH)
        at = ranges(self.offsets[:-1], strings)
        hashes = rolling_hash(BYTE_CODES[self.data], SEED)
        shard = sliding_min(hashes, LENGTH - SEED + 1)[at] << UNUSED_BITS if len(at) else hashes[:0]
        divided = found_in(shard, large)
        if divided.any():
            shard[divided] = RunHasher(BYTE_CODES[self.data])(at[divided], at[divided] + LENGTH) << UNUSED_BITS
        text = np.repeat(np.arange(len(strings)), strings)
        first = np.flatnonzero(np.concatenate([[True], (shard[1:] != shard[:-1]) | (text[1:] != text[:-1])])[: len(at)])
        last = np.concatenate([first[1:], [len(at)]])[: len(first)] - 1
        self.shard, self.text, self.start, self.end = shard[first], text[first], at[first], at[last] + LENGTH
        self.row, self.doc, self.divided = column(texts, "row")[self.text], column(texts, "doc")[self.text], divided[first]


def originals(texts: pa.Table, sent: pa.Table) -> pa.Table:
    return texts.filter(pa.array(~is_copy(texts, sent)))


def shard_rows(texts: pa.Table, shard: np.ndarray, doc: np.ndarray, size: np.ndarray) -> pa.Table:
    """Each shard once, with its size in units and, in the last bit, whether two documents of the block reach it."""
    order = np.argsort(shard)
    keys, docs = shard[order], doc[order]
    start = group_starts(keys)
    changes = np.concatenate([[0], np.cumsum(docs[1:] != docs[:-1])])[: len(docs)]
    several = changes[np.concatenate([start[1:], [len(docs)]])[: len(start)] - 1] > changes[start]
    units = np.add.reduceat(size[order], start) // SIZE_UNIT if len(start) else size[:0]
    return keys_of(texts, keys[start], units << 1 | several)


def send_shards(texts: pa.Table, sent: pa.Table) -> pa.Table:
    """Each shard that the block reaches."""
    pieces = Pieces(originals(texts, sent), NONE)
    return shard_rows(texts, pieces.shard, pieces.doc, pieces.end - pieces.start)


def join_shards(large_shard: int, rows: pa.Table) -> pa.Table:
    """Tell each block which of its shards at least two documents reach, and which of these are large."""
    keys, value = column(rows, "key").view(np.uint64), column(rows, "value")
    shared = np.flatnonzero(found_in(keys, repeated(keys)) | (value & 1 > 0))
    distinct, place = np.unique(keys[shared], return_inverse=True)
    size = np.bincount(place, (value[shared] >> 1) + 1, len(distinct)) * SIZE_UNIT
    return messages(column(rows, "block")[shared], SHARED_SHARD, keys[shared].view(np.int64), (size > large_shard)[place].astype(np.int64))


def shards_told(sent: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The shared shards of a block, large ones apart. Both are sorted."""
    told = of_kind(sent, SHARED_SHARD)
    keys, large = column(told, "key").view(np.uint64), column(told, "value") > 0
    return np.sort(keys[~large]), np.sort(keys[large])


def send_strings(texts: pa.Table, sent: pa.Table) -> pa.Table:
    """Each string that the block has in large shards."""
    _, large = shards_told(sent)
    if not len(large):
        return keys_of(texts, NONE)
    pieces = Pieces(originals(texts, sent), large)
    some = pieces.divided
    return shard_rows(texts, pieces.shard[some], pieces.doc[some], np.zeros(some.sum(), np.int64))


def join_strings(rows: pa.Table) -> pa.Table:
    """Tell each block which of its strings in large shards at least two documents have."""
    keys = column(rows, "key").view(np.uint64)
    shared = found_in(keys, repeated(keys)) | (column(rows, "value") > 0)
    return messages(column(rows, "block")[shared], SHARED_STRING, keys[shared].view(np.int64))


def send_pieces(texts: pa.Table, sent: pa.Table) -> pa.Table:
    """The pieces of shared shards. Of equal ones, only those of the smallest document go there; the others are known to be repeated."""
    small, large = shards_told(sent)
    pieces = Pieces(originals(texts, sent), large)
    strings = column(of_kind(sent, SHARED_STRING), "key").view(np.uint64)
    shared = np.flatnonzero(found_in(pieces.shard, np.sort(np.concatenate([small, strings]))))
    start, end = pieces.start[shared], pieces.end[shared]
    content = RunHasher(BYTE_CODES[pieces.data])(start, end)
    distinct, first = least_by_key(content, pieces.doc[shared])
    earliest = pieces.doc[shared] == first[np.searchsorted(distinct, content)] if len(shared) else np.zeros(0, bool)

    # Repeated pieces that touch become one range, which meets no others: any task can pass it on.
    known = np.flatnonzero(~earliest)
    text = pieces.text[shared[known]]
    apart = (text[1:] != text[:-1]) | (start[known][1:] > end[known][:-1])
    begin = np.flatnonzero(np.concatenate([[True], apart])[: len(known)])
    until = np.concatenate([begin[1:], [len(known)]])[: len(begin)] - 1

    piece = np.concatenate([shared[earliest], shared[known[begin]]])
    size = np.concatenate([(end - start)[earliest], end[known[until]] - start[known[begin]]])
    stored = np.where(np.arange(len(piece)) < earliest.sum(), size, 0)
    offsets = np.concatenate([[0], np.cumsum(stored)]).astype(np.int32)
    data = pieces.data[ranges(pieces.start[piece], stored)]
    return pa.table({
        "key": np.where(stored > 0, pieces.shard[piece].view(np.int64), pieces.row[piece]), "row": pieces.row[piece], "doc": pieces.doc[piece],
        "range": packed(pieces.start[piece] - pieces.offsets[pieces.text[piece]], size - stored),
        "piece": pa.BinaryArray.from_buffers(pa.binary(), len(piece), [None, pa.py_buffer(offsets), pa.py_buffer(data)]),
    })


def repeated_strings(pieces: pa.Array, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of distinct pieces that a smaller document has too: piece, start, size."""
    sizes = pc.binary_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = pc.binary_join_element_wise(pieces.cast(pa.large_binary()), pa.scalar(b"", pa.large_binary()), pa.scalar(b"\0", pa.large_binary()))
    offsets = np.concatenate([[0], np.cumsum(sizes + 1)])
    text = np.frombuffer(joined.buffers()[2], dtype=np.uint8)[: offsets[-1]].astype(np.int64) + 2
    text[offsets[1:] - 1] = 1  # ends a piece; no string of a piece reaches over it
    order = suffix_array(text)
    shared = common_prefixes(text, order)[order] >= LENGTH
    shared[0] = False
    piece = np.repeat(np.arange(len(sizes)), sizes + 1)
    start = np.flatnonzero(~shared)
    first = np.minimum.reduceat(docs[piece[order]], start)
    later = np.zeros(len(text), dtype=bool)
    later[order] = np.repeat(first, np.diff(np.concatenate([start, [len(order)]]))) < docs[piece[order]]
    # A suffix with fewer than 50 bytes left in its piece is no string of the shard.
    later &= np.arange(len(text)) + LENGTH < offsets[piece + 1]
    begin, end = spans(later)
    return piece[begin], begin - offsets[piece[begin]], end - begin + LENGTH - 1


def sort_shards(rows: pa.Table) -> pa.Table:
    """Find the strings of each shard that a smaller document has: ranges of documents."""
    owner, (at, size) = np.stack([column(rows, "row"), column(rows, "doc")]), unpacked(column(rows, "range"))
    has_text = size == 0
    gone = [np.vstack([owner, packed(at, size)])[:, ~has_text]]

    rows, owner, at = rows.filter(pa.array(has_text)), owner[:, has_text], at[has_text]
    doc = owner[1]
    size = pc.binary_length(rows.column("piece")).to_numpy().astype(np.int64)
    if rows.num_rows:
        codes = rows.column("piece").combine_chunks().dictionary_encode()
        content = codes.indices.to_numpy()
        _, first = least_by_key(content, doc)
        later = first[content] < doc
        gone.append(np.vstack([owner, packed(at, size)])[:, later])

        # One of each piece goes into the suffix array of its shard; a shard with a single piece has nothing to compare.
        _, one = np.unique(content, return_index=True)
        shard = column(rows, "key")[one]
        by_shard = np.argsort(shard, kind="stable")
        by_shard = by_shard[found_in(shard[by_shard].view(np.uint64), repeated(shard.view(np.uint64)))]
        starts = group_starts(shard[by_shard])
        filled = np.cumsum(size[one][by_shard])
        cuts = starts[group_starts(filled[starts] // SHARD_BYTES)] if len(starts) else starts
        kept = np.flatnonzero(~later)
        kept = kept[np.argsort(content[kept], kind="stable")]
        for begin, end in zip(cuts, [*cuts[1:], len(by_shard)]):
            some = by_shard[begin:end]
            piece, start, length = repeated_strings(codes.dictionary.take(pa.array(some)), first[some])
            low, high = (np.searchsorted(content[kept], some[piece], side=side) for side in ("left", "right"))
            row = kept[ranges(low, high - low)]
            start, length = np.repeat(start, high - low), np.repeat(length, high - low)
            gone.append(np.vstack([owner[:, row], packed(at[row] + start, length)]))
    return pa.table(list(np.concatenate(gone, axis=1)), names=["key", "value", "size"])


def remove(texts: pa.Table, sent: pa.Table) -> pa.Table:
    keys, docs, (data, offsets) = column(texts, "row"), column(texts, "doc"), text_bytes(texts.column("text"))
    size = np.diff(offsets) - 1
    gone = of_kind(sent, REMOVED)
    # Rows with equal keys and ids hold the same text and lose the same bytes.
    order = np.argsort(keys, kind="stable")
    low, high = (np.searchsorted(keys[order], column(gone, "key"), side=side) for side in ("left", "right"))
    row, sent_as = order[ranges(low, high - low)], np.repeat(np.arange(len(low)), high - low)
    same = docs[row] == column(gone, "value")[sent_as]
    at, length = unpacked(column(gone, "size")[sent_as[same]])
    start = offsets[row[same]] + at
    end = start + length
    copies = np.flatnonzero(is_copy(texts, sent) & (size >= LENGTH))
    start, end = np.concatenate([start, offsets[copies]]), np.concatenate([end, offsets[copies] + size[copies]])
    removed = np.cumsum(np.bincount(start, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1))[: len(data)] > 0
    kept = ~removed
    kept[offsets[1:] - 1] = False  # the spaces between texts
    n_removed = per_text(removed, offsets)
    kept_offsets = np.concatenate([[0], np.cumsum(size - n_removed)]).astype(np.int32)
    return pa.table({
        "doc_id": pa.array(docs, mask=docs == NO_ID), "n_bytes": size, "n_removed": n_removed, "repeats": runs_by_text(removed, offsets),
        "kept": pa.BinaryArray.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(kept_offsets), pa.py_buffer(data[kept])]),
    })


def remove_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", large_shard: int = LARGE_SHARD) -> DataFrame:
    """Cut every 50-byte string that a document with a smaller id also has.

    Returns a row per input row: ``doc_id, n_bytes, n_removed, repeats``
    (first and last byte of each removed run, from 0) and ``kept``, the other
    bytes of the UTF-8 text. What to remove is judged on the input alone;
    strings never reach over the end of a document. A null text is empty. Rows
    with equal ids take nothing from each other; a null id counts as larger
    than every other. A shard of more than ``large_shard`` bytes is divided, which changes the work but not the result.
    """
    blocks = TextBlocks(docs, doc_id, text)
    shards = blocks.meet(blocks.run(send_shards, None, KEYS), partial(join_shards, large_shard))
    strings = blocks.meet(blocks.run(send_strings, shards.where("value > 0"), KEYS), join_strings)
    gone = blocks.meet(blocks.run(send_pieces, shards.unionByName(strings), PIECES), sort_shards, GONE)
    return blocks.run(remove, gone.withColumns({"block": blocks.block_of("key"), "kind": F.lit(REMOVED)}), RESULT)


def document_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without repeated byte strings."""
    rows = remove_repeated_bytes(tables.read(spark, tables_dir, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
