"""Shards of nearly equal size, cut at sampled splitters.

Rows are drawn in proportion to their size; quantiles of the drawn keys split
the key space into many ranges of about the same bytes, however skewed the
keys are. Exact sums of the ranges then place the shard borders, and a range
that is too full for its shard is subdivided row by row.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daypulse.llm import tables
from daypulse.llm.runningtotals import running_totals

SHARDS = 40
RANGES = 512  # a power of two
DRAWN_PER_RANGE = 32
ROW_OVERHEAD = 16


def range_of(key: Column, splitters: Column, ranges: int) -> Column:
    """How many of the sorted splitters are at most ``key``, by binary search."""
    steps = F.array(*[F.lit(ranges >> k) for k in range(1, ranges.bit_length())])
    return F.aggregate(
        steps, F.lit(0),
        lambda at, step: F.when((at + step <= F.size(splitters)) & (F.get(splitters, at + step - 1) <= key), at + step).otherwise(at),
    )


def constant(values: list, kind: str) -> Column:
    """A literal array of keys."""
    return F.from_json(F.lit(json.dumps([v.asDict() for v in values])), f"array<{kind}>")


def sampled_splitters(rows: DataFrame, total: int, ranges: int) -> list:
    """Keys at the size-weighted quantiles of a sample of ``rows`` (key, size).

    A row is drawn with a probability in proportion to its size, decided by a
    hash of its key, so a repeated task draws the same rows.
    """
    draws = ranges * DRAWN_PER_RANGE
    chance = F.pmod(F.xxhash64("key", F.lit(17)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    drawn = rows.where(chance < F.col("size") * draws / F.lit(float(max(1, total)))).select("key").distinct()
    ranked = drawn.withColumn("part", F.ntile(ranges).over(Window.orderBy("key")))
    return [r.key for r in ranked.groupBy("part").agg(F.min("key").alias("key")).where("part > 1").orderBy("part").collect()]


def placed(rows: DataFrame, shards: int = SHARDS, ranges: int = RANGES) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with ``key`` (a struct) and ``size``.

    Shards follow the order of ``key``, so equal leading key fields stay
    together unless they overfill a shard. Each shard's bytes differ from the
    mean by less than two rows' sizes; slots count from 0 without gaps.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    splitters = sampled_splitters(rows, total, ranges)
    spans = rows.withColumn("span", range_of(F.col("key"), constant(splitters, rows.schema["key"].dataType.simpleString()), ranges))
    totals = running_totals(spans, [], "span", [F.col("key")], "size")
    middle = F.col("bytes_before") + F.col("size") / 2
    numbered = tables.stable(totals.withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / max(1, total))).cast("int")))
    firsts = numbered.groupBy("shard").agg(F.min("rows_before").alias("first")).withColumnRenamed("shard", "of")
    return numbered.join(F.broadcast(firsts), F.col("shard") == F.col("of")).withColumn("slot", F.col("rows_before") - F.col("first")).drop("of", "first", "span", "bytes_before", "rows_before")


def shard_keys(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One narrow row per document: id, size, checksum and a key under which equal texts are neighbours."""
    row_id = F.col(doc_id)
    return docs.select(
        row_id.alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.col(text).cast("binary")).alias("text_crc32"),
        F.struct(F.xxhash64(text).alias("text"), F.coalesce(row_id.cast("long"), F.lit(-1)).alias("row")).alias("key"),
    )


def shard_documents(docs: DataFrame, key: Column, shards: int = SHARDS, text: str = "text") -> DataFrame:
    """``docs`` with a ``shard`` column: nearly equal bytes, in the order of ``key`` (a struct without nulls).

    All rows and columns stay; a column named ``shard`` is replaced. Only the
    first key of each shard goes through Spark's driver.
    """
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("long")
    keys = tables.stable(docs.select(key.alias("key"), size.alias("size")))
    firsts = placed(keys, shards).groupBy("shard").agg(F.min("key").alias("key")).orderBy("shard").collect()
    if not firsts:
        return docs.withColumn("shard", F.lit(0))
    starts = constant([r.key for r in firsts], keys.schema["key"].dataType.simpleString())
    place = range_of(key, starts, 1 << len(firsts).bit_length())
    return docs.withColumn("shard", F.get(F.lit([r.shard for r in firsts]), F.greatest(place - 1, F.lit(0))))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put every document into one of 40 shards with nearly equal bytes."""
    rows = placed(tables.stable(shard_keys(tables.read(spark, tables_dir, "documents"))))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
