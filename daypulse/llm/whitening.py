"""Whiten embeddings: rotate and scale them so that their components are uncorrelated with variance one.

The covariance comes from variances alone. For two dimensions a and b,
``2 cov(a, b) = var(a + b) - var(a) - var(b)``, so one pass adds up squares of every dimension and of every sum of
two dimensions. Entries are whole numbers, taken relative to the rounded mean of their dimension: all
sums are exact, whatever the order in which tasks deliver them, and a rerun gives the same components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.llm import tables
from daypulse.llm.vectors import finite_vectors

SCALE = 64
OFFSET = 1_000_000
LARGEST = 2.0**45  # sums of squares of larger entries would not fit a decimal
CHUNK = 1 << 16  # entries that are squared together
TOTALS = "a int, b int, total decimal(38,0)"
RESULT = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whole_entries(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and entries, as whole numbers, of the vectors that take part."""
    place, size, matrix = finite_vectors(column)
    fits = (size == width) & (np.abs(matrix) < LARGEST / SCALE).all(axis=1)
    return place[fits], np.floor(SCALE * matrix[fits][:, :width]).astype(np.int64) + OFFSET


def roomy(numbers: np.ndarray, largest: int) -> np.ndarray:
    """``numbers``, as Python's integers if 64 bits can't hold results of up to ``largest``."""
    return numbers if largest < 1 << 63 else numbers.astype(object)


def collect_totals(vectors: DataFrame, width: int, totals_of) -> dict[tuple[int, int], int]:
    """Sum what ``totals_of`` gives for each matrix, by pair of dimensions; as many numbers as the width sets."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], int] = {}
        for batch in batches:
            entries = whole_entries(batch.column("vector"), width)[1]
            step = max(1, CHUNK // width)
            for first in range(0, len(entries), step):
                for pair, total in totals_of(entries[first : first + step]):
                    sums[pair] = sums.get(pair, 0) + int(total)
        if sums:
            a, b = zip(*sums)
            total = pa.array([Decimal(v) for v in sums.values()], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), total], names=["a", "b", "total"])

    rows = vectors.mapInArrow(add_up, TOTALS).groupBy("a", "b").agg(F.sum("total").alias("total"))
    return {(r.a, r.b): int(r.total) for r in rows.collect()}


def covariance(vectors: DataFrame, width: int, n: int, sums: list[int]) -> tuple[np.ndarray, list[int]]:
    """The covariance matrix of the entries, and the rounded means they were centred by."""
    middle = [round(s / n) for s in sums]
    rest = [s - n * m for s, m in zip(sums, middle)]  # sums of the centred entries

    def squares(entries: np.ndarray) -> Iterator[tuple[tuple[int, int], int]]:
        centred = np.ascontiguousarray((entries - np.array(middle)).T)
        centred = roomy(centred, 4 * int(np.abs(centred).max()) ** 2 * centred.shape[1])
        for a in range(width):
            yield (a, a), (centred[a] ** 2).sum()
            pairs = centred[a] + centred[a + 1 :]
            yield from zip(((a, b) for b in range(a + 1, width)), (pairs**2).sum(axis=1))

    totals = collect_totals(vectors, width, squares)

    def variance(a: int, b: int) -> int:
        """n squared times the variance of dimension a, or of a + b."""
        return n * totals[a, b] - (rest[a] + rest[b] if a != b else rest[a]) ** 2

    out = np.empty((width, width))
    for a in range(width):
        out[a, a] = variance(a, a) / n**2
        for b in range(a + 1, width):
            out[a, b] = out[b, a] = (variance(a, b) - variance(a, a) - variance(b, b)) / (2 * n**2)
    return out, middle


def whiten(rows: DataFrame, components: int = 32, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Whitened components of every vector, with the share of variance that each explains.

    An entry c counts as the whole number ``floor(64 c) + 1000000``. Returns a row per vector and component, from 1 by falling
    variance: ``vec_id, component, n`` (vectors in the fit), ``deviation`` (sum over dimensions of (n x - S) squared, S being the
    dimension's sum; null if it doesn't fit a long), ``whitened, explained, identity_error`` (how far the whitened covariance is from
    the identity at most). Components without any variance have a null ``whitened``. Left out are
    null vectors, those with null, non-finite or huge entries (2**45 / 64 or more), and those of another
    length than most (the longer if two are as frequent). Repeated rows count as often as they occur; ids are not used.
    """
    schema = RESULT.format(rows.schema[vec_id].dataType.simpleString())
    vectors = rows.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector")).where(F.size("vector") > 0)
    usual = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = usual.width if usual else 1

    def sums_of(entries: np.ndarray) -> Iterator[tuple[tuple[int, int], int]]:
        yield (-1, -1), len(entries)
        yield from zip(((a, a) for a in range(width)), entries.sum(axis=0))

    totals = collect_totals(vectors.select("vector"), width, sums_of)
    n = totals.pop((-1, -1), 0)
    if not n:
        return rows.sparkSession.createDataFrame([], schema)
    sums = [totals[a, a] for a in range(width)]
    matrix, middle = covariance(vectors.select("vector"), width, n, sums)

    variance, axes = np.linalg.eigh(matrix)
    variance, axes = variance[::-1][:components], axes[:, ::-1][:, :components]
    varies = variance > 1e-12 * max(variance[0], 0)
    axes = axes * np.where(np.take_along_axis(axes, np.abs(axes).argmax(axis=0)[None], axis=0) < 0, -1, 1)  # either sign is right: choose one
    factors = axes / np.sqrt(np.where(varies, variance, 1))
    explained = variance / (np.trace(matrix) or 1)
    error = np.abs(factors.T @ matrix @ factors - np.eye(len(variance)))[np.ix_(varies, varies)].max(initial=0)
    rest = [s - n * m for s, m in zip(sums, middle)]

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, entries = whole_entries(batch.column("vector"), width)
            centred = entries - np.array(middle)
            away = roomy(centred, width * (n * (int(np.abs(centred).max(initial=0)) + 1)) ** 2) * n - np.array(rest)
            deviation = [d if d < 1 << 63 else None for d in (away**2).sum(axis=1).tolist()]
            whitened = (away / n).astype(float) @ factors
            count = len(variance)
            each = np.repeat(np.arange(len(place)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(place)).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(place))),
                pa.array(np.full(len(each), n)),
                pa.array(deviation, pa.int64()).take(pa.array(each)),
                pa.array(whitened.ravel(), mask=np.tile(~varies, len(place))),
                pa.array(np.tile(explained, len(place))),
                pa.array(np.full(len(each), error)),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return whiten(tables.read(spark, tables_dir, "embeddings"))
