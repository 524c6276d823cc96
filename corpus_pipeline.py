"""From raw documents to training shards.

The stages run one after another, each on all documents that the one before
kept: low quality goes first, then near-duplicates, then documents that give away
benchmark items; the rest is mixed by source and cut into shards. Every stage
writes its result, so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.llm import tables
from daypulse.llm.decontamination import find_benchmark_text
from daypulse.llm.keyfilter import may_be_among
from daypulse.llm.mixing import mix_sources
from daypulse.llm.nearduplicates import near_duplicates
from daypulse.llm.qualityclassifier import score_quality
from daypulse.llm.sharding import shard_documents
from daypulse.session import work_folder


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for the given doc_ids; rows without an id stay.

    Most documents stay, and their texts are not shuffled for that.
    """
    gone = tables.stable(ids.select(F.col("doc_id").alias("_gone")).distinct())
    suspected = may_be_among(docs.doc_id, gone)
    suspects = docs.where(suspected)
    return docs.where(~suspected).union(suspects.join(gone, suspects.doc_id == F.col("_gone"), "left_anti"))


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out what the quality classifier, trained on the ``labels`` table, rejects."""
    scores = score_quality(docs, tables.read(spark, tables_dir, "labels"))
    return without(docs, scores.where(~F.col("kept")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    return without(docs, near_duplicates(docs).where("doc_id > component_id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that give away test strings of the ``benchmark`` table.

    A test string may be a single common word. So fewer than five words count only if they are half of the document.
    """
    found = find_benchmark_text(docs, tables.read(spark, tables_dir, "benchmark"))
    hit = F.size("hits")
    return without(docs, found.where((hit >= 5) | (hit > 0) & (2 * hit >= F.col("n_words"))))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put all documents in the order of the mix, which the written files keep."""
    slots = mix_sources(docs).groupBy(F.col("doc_id").alias("_of")).agg(F.min("slot").alias("_slot"))
    placed = docs.join(slots, docs.doc_id.eqNullSafe(F.col("_of")), "left")
    return placed.repartitionByRange("_slot", "doc_id").sortWithinPartitions("_slot", "doc_id").select(*[docs[c] for c in docs.columns])


def order_in_files(docs: DataFrame) -> Column:
    """The place of each row in the files it is read from, or an order by text for other rows."""
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return F.struct(F.xxhash64("text").alias("file"), F.xxhash64("doc_id").alias("row"))
    number = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long")
    return F.struct(F.coalesce(number, F.xxhash64("_metadata.file_name")).alias("file"), F.col("_metadata.row_index").alias("row"))


def cut_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the mix into shards of nearly equal size: documents with a ``shard`` column."""
    return shard_documents(docs, order_in_files(docs))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_by_source),
    ("shards", cut_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table; each result is written under the checkpoint folder."""
    folder = work_folder(spark, "corpus")
    docs = tables.read(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
