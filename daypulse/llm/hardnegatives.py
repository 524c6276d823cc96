"""Mine hard negatives: for an anchor and a positive, the closest vectors of other labels.

All vectors are dealt into blocks that fit a task. The anchors stream past every block twice: first each block
sends its best positives of every anchor, then, once the best of all are known, its best negatives in
the window below each positive. These scores are shuffled by anchor and sorted by (anchor, descending score, id) within
their partitions, so that one reader sees a positive before its negatives. It opens a window at
each positive and hands out negatives until the window is full, holding no more than an anchor's few open windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daypulse.llm import tables
from daypulse.llm.vectors import finite_vectors

SCALE = 256
POSITIVES, NEGATIVES = 5, 10  # of each anchor, and of each of its positives
LOWEST, HIGHEST = 30, 90  # a negative's score in percent of the positive's
BLOCK_ENTRIES = 1 << 24  # of the vectors in a block: 64 MB as floats
SCORES = 1 << 20  # worked out at once
POSITIVE, NEGATIVE = 0, 1

SCORED = "anchor long, score long, kind int, id long"
ARROW_SCORED = pa.schema([("anchor", pa.int64()), ("score", pa.int64()), ("kind", pa.int32()), ("id", pa.int64())])
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, in the fastest type that holds them; beyond a long, the nearest long."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = width * np.abs(a).max(initial=0) * np.abs(b).max(initial=0)
    if largest < 2**53:
        kind = np.float32 if largest < 2**24 else np.float64
        return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    whole = [[[int(x) for x in row] for row in side] for side in (a, b)]
    exact = np.array(whole[0], dtype=object) @ np.array(whole[1], dtype=object).T
    return np.clip(exact, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def highest(score: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores; of equal ones, the first."""
    place = np.arange(len(score))
    if len(score) > count:
        place = np.flatnonzero(score >= np.partition(score, len(score) - count)[len(score) - count])
    return place[np.argsort(-score[place], kind="stable")][:count]


class Block:
    """The vectors of one block, in the order of their ids."""

    def __init__(self, parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        width = max(matrix.shape[1] for _, _, matrix in parts)
        self.id, self.label = (np.concatenate([part[i] for part in parts]) for i in (0, 1))
        self.matrix = np.concatenate([np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))) for _, _, matrix in parts])
        # Repeated rows are neighbours here; they count once.
        same = (self.id[1:] == self.id[:-1]) & (self.label[1:] == self.label[:-1]) & (self.matrix[1:] == self.matrix[:-1]).all(axis=1)
        if same.any():
            keep = np.concatenate([[True], ~same])
            self.id, self.label, self.matrix = self.id[keep], self.label[keep], self.matrix[keep]

    def positives(self, anchor: int, label: int, score: np.ndarray, _: None) -> Iterator[tuple[int, int, int, int]]:
        those = np.flatnonzero((self.label == label) & (self.id != anchor))
        for i in those[highest(score[those], POSITIVES)]:
            yield anchor, int(score[i]), POSITIVE, int(self.id[i])

    def negatives(self, anchor: int, label: int, score: np.ndarray, positives: list[int]) -> Iterator[tuple[int, int, int, int]]:
        others = self.label != label
        found = set()
        for positive in set(positives):
            low, high = window(positive)
            those = np.flatnonzero(others & (score >= low) & (score <= high))
            found.update(those[highest(score[those], NEGATIVES)].tolist())
        for i in found:
            yield anchor, int(score[i]), NEGATIVE, int(self.id[i])


def window(positive: int) -> tuple[int, int]:
    """Lowest and highest score of a positive's negatives."""
    return -(-LOWEST * positive // 100), HIGHEST * positive // 100


def in_blocks(vectors: DataFrame, anchors: DataFrame, blocks: int, choose) -> DataFrame:
    """Score every anchor against every block of vectors and return what ``choose`` picks of each block."""
    members = vectors.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("is_anchor"), "id", "label", "vector", F.lit(None).cast("array<long>").alias("positives"))
    visits = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("is_anchor"), "id", "label", "vector", "positives")

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, block = None, [], None
        for batch in batches:
            place, _, matrix = finite_vectors(batch.column("vector"))
            matrix = np.floor(SCALE * matrix)
            if np.abs(matrix).max(initial=0) < 2**24:
                matrix = matrix.astype(np.float32)
            of, is_anchor, ids, labels = (batch.column(c).to_numpy(zero_copy_only=False)[place] for c in ("block", "is_anchor", "id", "label"))
            positives = batch.column("positives").take(pa.array(place)).to_pylist()
            edges = np.flatnonzero((of[1:] != of[:-1]) | (is_anchor[1:] != is_anchor[:-1])) + 1
            for first, last in zip([0, *edges], [*edges, len(of)]):
                if first == last:
                    continue
                if of[first] != number:
                    number, parts, block = of[first], [], None
                if not is_anchor[first]:
                    parts.append((ids[first:last], labels[first:last], matrix[first:last]))
                    continue
                if parts:
                    block, parts = Block(parts), []
                if block is None:
                    continue
                step = max(1, SCORES // len(block.id))
                for start in range(first, last, step):
                    some = range(start, min(start + step, last))
                    scores = inner_products(matrix[some.start : some.stop], block.matrix)
                    out = [row for i, score in zip(some, scores) for row in choose(block, int(ids[i]), labels[i], score, positives[i])]
                    if out:
                        yield pa.RecordBatch.from_pydict(dict(zip(("anchor", "score", "kind", "id"), map(pa.array, zip(*out)))), schema=ARROW_SCORED)

    rows = members.unionByName(visits).repartitionById(blocks, "block")
    return rows.sortWithinPartitions("block", "is_anchor", "id", "label", "vector").mapInArrow(work, SCORED)


def hand_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read scores by (anchor, descending score, id), open a window at each positive and fill it with negatives."""
    anchor, windows = None, []
    for batch in batches:
        out = []
        for of, score, kind, vec_id in zip(*(batch.column(c).to_pylist() for c in ("anchor", "score", "kind", "id"))):
            if of != anchor:
                anchor, windows = of, []
            if kind == POSITIVE:
                windows.append([vec_id, score, *window(score), 0])
                continue
            for place in windows:
                positive, positive_score, low, high, count = place
                if low <= score <= high and count < NEGATIVES:
                    place[4] += 1
                    out.append((anchor, positive, count + 1, vec_id, positive_score, score))
        if out:
            names = [field.split()[0] for field in RESULT.split(", ")]
            columns = [pa.array(values, pa.int32() if name == "rank" else pa.int64()) for name, values in zip(names, zip(*out))]
            yield pa.RecordBatch.from_arrays(columns, names=names)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor's best positives, the best-scoring rows of other labels that are clearly less alike.

    Entries count as ``floor(256 x)``, a score is the inner product. An anchor's positives are the 5 best other rows of its label; a
    positive's negatives are the 10 best rows of other labels with 30 to 90 percent of its score; equal scores go by smaller id.
    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score, negative_score``.

    Rows without an id, a label or a vector, or with null or non-finite entries, take no part. Vectors of different lengths are
    compared where both have entries. Repeated rows count once. Rows with equal ids are never compared with each other; as an anchor
    only the one with the smallest label and vector counts. Every anchor is scored against every row: the work grows with both.
    """
    usable = F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()
    vectors = rows.where(usable).select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"), is_anchor.alias("chosen"))
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    least = F.min(F.struct("label", "vector")).alias("row")
    anchors = vectors.where("chosen").where(whole).groupBy("id").agg(least).select("id", "row.label", "row.vector")
    entries = vectors.agg(F.sum(F.size("vector"))).first()[0] or 0
    blocks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + entries // BLOCK_ENTRIES)

    near = in_blocks(vectors, anchors.withColumn("positives", F.lit(None).cast("array<long>")), blocks, Block.positives)
    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    positives = tables.stable(near.withColumn("n", F.row_number().over(best)).where(F.col("n") <= POSITIVES).drop("n"))
    known = positives.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("positives"))
    negatives = in_blocks(vectors, anchors.join(known, "id"), blocks, Block.negatives)

    scored = positives.unionByName(negatives).repartition("anchor")
    return scored.sortWithinPartitions("anchor", F.desc("score"), "kind", "id").mapInArrow(hand_out, RESULT)
