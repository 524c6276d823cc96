"""Runs of offsets, in memory and as the state of a stream."""

import random

import numpy as np

from daypulse.sources import tables
from daypulse.streaming import offsets

from .helpers import ts
from .test_streaming import ONCE, lagging


def test_runs_match_a_plain_set():
    rng = random.Random(4)
    runs, seen, rows = offsets.Runs(), set(), 0
    for _ in range(60):
        batch = [rng.randrange(300) for _ in range(rng.randrange(12))]
        fresh = [n for i, n in enumerate(batch) if n not in seen and n not in batch[:i]]
        assert [batch[i] for i in runs.add(np.array(batch, np.int64))] == fresh
        seen |= set(batch)
        rows += len(batch)
        covered = [n for a, b in zip(runs.first, runs.last) for n in range(a, b + 1)]
        assert covered == sorted(seen) and all(runs.first[1:] > runs.last[:-1] + 1)
        assert len(covered) + runs.repeats.sum() == rows


def test_late_messages_close_their_gap_after_a_restart(spark, scratch):
    def row(topic, partition, offset):
        return topic, partition, offset, ts("2024-01-01 00:00"), None

    batches = [[row("a", 0, n) for n in (0, 1, 2, 5, 5)] + [row("a", 1, 7)], [row("a", 0, n) for n in (6, 1)], [row("a", 0, n) for n in (4, 3)]]
    want = [{("a", 0, 0, 2, 0), ("a", 0, 5, 5, 1), ("a", 1, 7, 7, 0)}, {("a", 0, 0, 2, 1), ("a", 0, 5, 6, 1), ("a", 1, 7, 7, 0)}, {("a", 0, 0, 6, 2), ("a", 1, 7, 7, 0)}]
    for batch, runs in zip(batches, want):
        lagging(spark, scratch, tables.LOG_MESSAGES, [batch], lambda s: offsets.topic_offsets_stream(s, scratch + "/out", scratch + "/c", trigger=ONCE))
        assert {tuple(r) for r in offsets.read_offset_runs(spark, scratch + "/out").collect()} == runs
