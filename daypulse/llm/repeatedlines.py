"""Remove lines that many documents share.

Most lines occur once, so their keys need not meet. A first pass marks the hash of every long line in
two Bloom filters, one for hashes seen once and one for hashes seen again. A second pass looks
every line up in the second filter, and only lines found there are shuffled: their exact keys
decide in how many documents each occurs and which document keeps it.

The filters have a fixed largest size. A corpus with more lines than they can tell apart makes more lines
suspected, at worst all of them: that costs a shuffle of short rows, and the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.llm import tables

SPACE = " \t\n\v\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_BITS, MOST_BITS = 1 << 16, 1 << 28  # of a filter; 32 MB at most
PIECE = 1 << 14  # bytes of a filter that are merged together
SALTS = 32  # a key that very many documents share is joined in so many parts
NO_ID = -(1 << 63)  # a null id counts as smaller than all others


def line_key(line: Column) -> Column:
    """What makes two lines equal: no white space around them, and A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACE)), UPPER, LOWER)


def bits_of(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two places of each hash in a filter, as bytes and masks (two rows each)."""
    place = np.stack([hashes, hashes >> np.uint64(32)]) & np.uint64(bits - 1)
    return (place >> np.uint64(3)).astype(np.int64), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8)


def holds(filter_: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    byte, mask = bits_of(hashes, 8 * len(filter_))
    return ((filter_[byte] & mask) != 0).all(axis=0)


def mark(filter_: np.ndarray, hashes: np.ndarray) -> None:
    byte, mask = bits_of(hashes, 8 * len(filter_))
    np.bitwise_or.at(filter_, byte.ravel(), mask.ravel())


def seen_again(hashes: DataFrame, bits: int) -> np.ndarray:
    """The Bloom filter of all hashes that occur more than once in column ``hash``.

    Every task fills a pair of filters of its own. Pieces of them are then merged: what two tasks have
    seen once each has been seen again.
    """

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            new, count = np.unique(batch.column("hash").to_numpy().view(np.uint64), return_counts=True)
            mark(again, new[(count > 1) | holds(once, new)])
            mark(once, new)
        for piece in range(-(-len(once) // PIECE)):
            part = slice(piece * PIECE, (piece + 1) * PIECE)
            if once[part].any():
                yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()), "once": [once[part].tobytes()], "again": [again[part].tobytes()]})

    def merge(pieces: pa.Table) -> pa.Table:
        once = again = np.zeros(1, np.uint8)
        for one, two in zip(pieces.column("once"), pieces.column("again")):
            one, two = (np.frombuffer(side.as_py(), np.uint8) for side in (one, two))
            once, again = once | one, again | two | (once & one)
        return pa.table({"piece": pieces.column("piece")[:1], "again": [again.tobytes()]})

    # One pair of filters for each core, however many files there are.
    tasks = hashes.coalesce(hashes.sparkSession.sparkContext.defaultParallelism)
    pieces = tasks.mapInArrow(fill, "piece int, once binary, again binary").groupBy("piece").applyInArrow(merge, "piece int, again binary")
    out = np.zeros(bits // 8, np.uint8)
    for row in pieces.toLocalIterator():
        out[row.piece * PIECE : row.piece * PIECE + len(row.again)] = np.frombuffer(row.again, np.uint8)
    return out


def remove_repeated_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop lines of at least ``min_chars`` characters found in ``min_documents`` documents or more.

    The document with the largest id keeps its lines of that key; all others lose theirs. Lines are equal if they differ
    only in white space around them and in the case of A-Z. Returns a row per input row: ``doc_id, n_lines, n_dropped,
    kept_text``. A null or empty text is one empty line. A row that occurs twice counts as one document, rows with equal ids and
    different texts as several. A null id counts as smaller than all others.
    """
    spark = docs.sparkSession
    number = F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))
    rows = docs.select(F.xxhash64(text).alias("row"), number.alias("doc"), F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    lines = rows.select("row", "doc", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    long_lines = lines.where(F.char_length("line") >= min_chars).select("row", "doc", "place", line_key(F.col("line")).alias("key"))
    hashed = long_lines.where(F.char_length("key") >= min_chars).withColumn("hash", F.xxhash64("key"))

    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (size // 8).bit_length()))
    again = spark.sparkContext.broadcast(seen_again(hashed.select("hash"), bits))

    @F.arrow_udf("boolean")
    def suspected(hashes: pa.Array) -> pa.Array:
        return pa.array(holds(again.value, hashes.to_numpy().view(np.uint64)))

    suspects = hashed.where(suspected("hash")).select("row", "doc", "place", F.unhex(F.sha2("key", 256)).alias("key"))
    held = tables.stable(suspects.groupBy("key", "row", "doc").agg(F.collect_set("place").alias("places")))
    shared = held.groupBy("key").agg(F.count("*").alias("documents"), F.max("doc").alias("keeper")).where(F.col("documents") >= min_documents)
    shared = shared.select("key", "keeper", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    lost = held.withColumn("salt", F.pmod("row", F.lit(SALTS)).cast("int")).join(shared, ["key", "salt"]).where("doc < keeper")
    lost = lost.groupBy("row", "doc").agg(F.flatten(F.collect_list("places")).alias("places"))

    # The one-element array keeps Spark from splitting the text anew for every line.
    parts = F.struct(F.split("text", "\n").alias("lines"), F.coalesce("places", F.array().cast("array<int>")).alias("places"))
    split = rows.join(lost, ["row", "doc"], "left").select("doc_id", F.inline(F.array(parts)))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "places")
    n_lines = F.size("lines").cast("long")
    return split.select(
        "doc_id", n_lines.alias("n_lines"), (n_lines - F.size(kept)).alias("n_dropped"),
        F.array_join(F.transform(kept, lambda place: F.get("lines", place)), "\n").alias("kept_text"),
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without lines that many documents share."""
    rows = remove_repeated_lines(tables.read(spark, tables_dir, "documents"))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
