"""Embedding jobs against plain loops over the same rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from daypulse.llm import hardnegatives
from daypulse.llm.hardnegatives import mine_hard_negatives
from daypulse.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, id int, n int"


def rows(dimensions=6, count=400):
    rng = random.Random(3)
    centre = [[rng.gauss(0, 0.3) for _ in range(dimensions)] for _ in range(4)]
    out = []
    for i in range(count):
        label = 0 if i % 3 == 0 else rng.randrange(4)
        out.append((i, [float(np.float32(rng.gauss(c, 0.2))) for c in centre[label]], label))
    out[20] = (20, out[40][1], 1)  # ties
    out[21] = (21, out[40][1], 2)
    out += [(1000, None, 1), (1010, [0.1, None] + [0.2] * (dimensions - 2), 1), (1020, [math.nan] * dimensions, 2), (1030, [math.inf] * dimensions, 0)]
    return out


def table(spark, data):
    return spark.createDataFrame([(*r, "x", 1, 1) for r in data], SCHEMA)


def usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def mined(data):
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in dict.fromkeys((i, tuple(v), label) for i, v, label in data if i is not None and label is not None and usable(v))]
    for anchor, vector, label in whole:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, v, other in whole if i != anchor)
        for low, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(-s, i) for s, i, other in scored if other != label and 30 * -low <= 100 * -s <= 90 * -low]
            for rank, (score, negative) in enumerate(fits[:10], 1):
                yield anchor, positive, rank, negative, -low, score


@pytest.mark.parametrize("block_entries", [1 << 24, 300])
def test_hard_negatives(spark, monkeypatch, block_entries):
    monkeypatch.setattr(hardnegatives, "BLOCK_ENTRIES", block_entries)
    data = rows() + [(None, [0.1] * 6, 1), (2000, [0.1] * 6, None)]
    data += [data[7], data[40]]  # repeated rows
    got = mine_hard_negatives(table(spark, data), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(mined(data))
    assert got


def test_hard_negatives_of_an_empty_table_and_of_huge_entries(spark):
    assert mine_hard_negatives(table(spark, []), F.col("vec_id") == 0).count() == 0
    data = [(0, [1e30, 1.0], 0), (1, [1e30], 0), (2, [1.0, 1.0], 1), (3, [], 1)]
    mine_hard_negatives(table(spark, data), F.col("vec_id") == 0).collect()


def test_whitening(spark):
    data = rows()
    data.append(data[5])  # a repeated row counts twice
    data += [(3000, [0.5] * 3, 1), (3001, [], 1), (3002, [3e38] * 6, 1)]
    got = whiten(table(spark, data), components=4).collect()

    kept = [(i, [math.floor(64 * x) + 1_000_000 for x in v]) for i, v, _ in data[:400] + [data[5]]]
    x = np.array([v for _, v in kept])
    n, centred = len(x), x - x.mean(axis=0)
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    variance, axes = variance[::-1], axes[:, ::-1]
    assert sorted((r.vec_id, r.component) for r in got) == sorted((i, c) for i, _ in kept for c in range(1, 5))

    deviation = dict(zip([i for i, _ in kept], ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()))
    assert all(r.n == n and r.deviation == deviation[r.vec_id] and r.identity_error < 1e-9 for r in got)
    expected = dict(zip([i for i, _ in kept], centred @ axes / np.sqrt(variance)))
    for c in range(4):
        mine = sorted((r.vec_id, r.whitened, r.explained) for r in got if r.component == c + 1)
        want = np.array([expected[i][c] for i, _, _ in mine])
        values = np.array([v for _, v, _ in mine])
        assert min(np.abs(values - want).max(), np.abs(values + want).max()) < 1e-6
        assert abs(mine[0][2] - variance[c] / variance.sum()) < 1e-9


def test_whitening_without_variance(spark):
    assert whiten(table(spark, []), vec_id="vec_id").count() == 0
    assert whiten(table(spark, [(1, None, 1), (2, [math.nan], 1)])).count() == 0
    (row, other) = whiten(table(spark, [(None, [1.0, 2.0], 1)])).collect()
    assert (row.vec_id, row.n, row.deviation, row.whitened, row.identity_error) == (None, 1, 0, None, 0.0)
    assert {row.component, other.component} == {1, 2}
