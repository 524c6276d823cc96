"""Rows are told apart by their keys before a join, so that most texts stay where they are."""

from pyspark.sql import functions as F

import corpus_pipeline
from daypulse.llm.keyfilter import may_be_among


def test_all_keys_and_few_others_pass(spark):
    rows = spark.range(-5000, 95_000).withColumn("wanted", F.col("id") % 50 == 0)
    keys = rows.where("wanted").select(F.col("id").alias("key"))
    passed = rows.where(may_be_among(F.col("id"), keys)).groupBy("wanted").count().collect()
    found = {r.wanted: r["count"] for r in passed}
    assert found[True] == 2000 and found[False] < 98_000 / 10


def test_nothing_is_among_no_keys(spark):
    assert spark.range(100).where(may_be_among(F.col("id"), spark.range(0))).isEmpty()


def test_documents_are_left_out_without_shuffling_the_others(spark, monkeypatch):
    """Ids may be missing, repeated or of another whole-number type. The join gets hardly more than what goes."""
    docs = spark.range(20_000).select(F.when(F.col("id") % 1000 != 7, F.col("id") % 19_000).cast("int").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    ids = spark.range(0, 19_000, 100).select(F.col("id").alias("doc_id"))
    joined = []
    frame, join = type(docs), type(docs).join
    monkeypatch.setattr(frame, "join", lambda self, *args: joined.append(self.count()) or join(self, *args))
    left = sorted(r.text for r in corpus_pipeline.without(docs, ids).collect())
    assert left == sorted(f"text {n}" for n in range(20_000) if n % 1000 == 7 or n % 19_000 % 100)
    assert len(joined) == 1 and joined[0] < 3000
