"""Compare all texts with each other in bounded blocks.

Texts are dealt into blocks of a few megabytes by their row keys, hashes of id and
text: rows without an id, or with equal ids, stay apart unless their texts are equal too. In a pass, every block works on its texts in one task and sends out short rows
(a 64-bit key with a little data). Rows with equal keys meet, and what they
show goes back to the blocks as messages, which the next pass reads beside
the texts. A block sends a key once, however many of its texts share it, so a key that
a third of all documents have meets as many rows as there are blocks. Every
pass reads the same shuffled texts; Spark writes them once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypulse.llm import tables
from daypulse.llm.wordarrays import NO_ID, group_starts

BLOCK_BYTES = 2 << 20

MESSAGE = "block int, kind int, key long, value long, size long"
KEYS = "block int, key long, value long"  # what blocks send out
COPY = 0  # key and size: row key and id of a row whose whole text a document with a smaller id has; value: that one's row key


class TextBlocks:
    """Documents in blocks, and which of them are whole copies of earlier ones."""

    def __init__(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"):
        number = F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))
        size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
        digest = F.unhex(F.sha2(F.col(text), 256))
        prints = tables.stable(docs.select(number.alias("doc"), size.alias("size"), digest.alias("print")))
        self.count = 1 + (prints.agg(F.sum("size")).first()[0] or 0) // BLOCK_BYTES
        conf = docs.sparkSession.conf
        self.meeting_places = max(int(conf.get("spark.sql.shuffle.partitions")), self.count // 4)

        block = self.block_of("row").alias("block")
        self.texts = docs.select(F.xxhash64(number, digest).alias("row"), number.alias("doc"), F.col(text).alias("text")).select(block, "row", "doc", "text")
        first = prints.where("size > 0").groupBy("print").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1")
        copies = prints.join(first, "print").where("doc > first").select(F.xxhash64("doc", "print").alias("row"), "doc", F.xxhash64("first", "print").alias("first"))
        self.copies = copies.select(block, F.lit(COPY).alias("kind"), F.col("row").alias("key"), F.col("first").alias("value"), F.col("doc").alias("size"))

    def block_of(self, row: str) -> Column:
        return F.pmod(F.xxhash64(row), F.lit(self.count)).cast("int")

    def run(self, work: Callable[[pa.Table, pa.Table], pa.Table], messages: DataFrame | None, schema: str) -> DataFrame:
        """One pass: ``work(texts, messages)`` for each block; copies are always among the messages."""
        sent = self.copies if messages is None else self.copies.unionByName(messages)
        return self.texts.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(work, schema)

    def meet(self, rows: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str = MESSAGE) -> DataFrame:
        """Bring rows with equal ``key`` together and compare them, many keys at a time."""

        def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
            if table is not None:
                yield from compare(table).to_batches(max_chunksize=100_000)

        return rows.repartition(self.meeting_places, "key").mapInArrow(whole, schema)


def column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def messages(block: np.ndarray, kind: int, key: np.ndarray, value: np.ndarray | None = None, size: np.ndarray | None = None) -> pa.Table:
    none = np.zeros(len(key), np.int64)
    return pa.table({
        "block": block.astype(np.int32), "kind": np.full(len(key), kind, np.int32), "key": key,
        "value": none if value is None else value, "size": none if size is None else size,
    })


def keys_of(texts: pa.Table, key: np.ndarray, value: np.ndarray | None = None) -> pa.Table:
    """What a block sends out: 64-bit hashes, each with a number."""
    block = texts.column("block")[0].as_py() if texts.num_rows else 0
    return pa.table({"block": np.full(len(key), block, np.int32), "key": key.view(np.int64), "value": np.zeros(len(key), np.int64) if value is None else value})


def of_kind(sent: pa.Table, kind: int) -> pa.Table:
    return sent.filter(pa.array(column(sent, "kind") == kind))


def is_copy(texts: pa.Table, sent: pa.Table) -> np.ndarray:
    copies = of_kind(sent, COPY)
    return np.isin(column(texts, "row"), column(copies, "key")) & np.isin(column(texts, "doc"), column(copies, "size"))


def least_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with the smallest value of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    start = group_starts(keys)
    return keys[start], np.minimum.reduceat(values[order], start) if len(start) else values[:0]


def spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true flags."""
    edge = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def runs_by_text(removed: np.ndarray, first: np.ndarray) -> pa.Array:
    """For each text (``first[i]:first[i + 1]``), the first and last place of each run of true flags."""
    edge = np.zeros(len(removed) + 1, dtype=bool)
    edge[first] = True
    inner = np.flatnonzero(edge[: len(removed)] & removed & np.concatenate([[False], removed[:-1]])[: len(removed)])
    start, end = spans(removed)
    start, end = np.sort(np.concatenate([start, inner])), np.sort(np.concatenate([end, inner])) - 1
    begin = first[np.searchsorted(first, start, side="right") - 1]
    pairs = pa.StructArray.from_arrays([pa.array((start - begin).astype(np.int32)), pa.array((end - begin).astype(np.int32))], names=["first", "last"])
    return pa.ListArray.from_arrays(np.searchsorted(start, first).astype(np.int32), pairs)
