"""Remember which offsets of a topic have arrived as unbroken runs instead of one by one.

Offsets are dense, so nearly all that a partition has received is one run from its first offset to its last. The state of a
partition is a short list of runs, however many messages it has had; a gap adds a run until the missing messages come.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from daypulse.streaming.sink import start

STATE = "first ARRAY<BIGINT>, last ARRAY<BIGINT>, repeats ARRAY<BIGINT>, version BIGINT"
RUNS = "kafka_partition INT, version BIGINT, first_offset BIGINT, last_offset BIGINT, repeats BIGINT, topic STRING"
# The offsets of a partition are dealt into so many lanes, each with dense numbers and a state of its own.
LANES = 16


class Runs:
    """Unbroken runs of offsets, and how many rows repeated one of their messages."""

    def __init__(self, first: list[int] = (), last: list[int] = (), repeats: list[int] = ()):
        self.first, self.last, self.repeats = (np.array(side, dtype=np.int64) for side in (first, last, repeats))

    def add(self, offsets: np.ndarray) -> np.ndarray:
        """Take in the offsets of some rows; returns the places of rows that bring a new one."""
        new, place, count = np.unique(offsets, return_index=True, return_counts=True)
        run = np.searchsorted(self.first, new, side="right") - 1
        fresh = run < 0
        fresh[~fresh] = new[~fresh] > self.last[run[~fresh]]

        single = new[fresh]
        first, last = np.concatenate([self.first, single]), np.concatenate([self.last, single])
        order = np.argsort(first)
        first, last = first[order], last[order]
        repeats = np.concatenate([self.repeats, np.zeros(len(single), np.int64)])[order]
        begins = np.flatnonzero(np.concatenate([[True], first[1:] > last[:-1] + 1])[: len(first)])
        self.first, self.last = first[begins], last[np.concatenate([begins[1:], [len(first)]]) - 1] if len(first) else last
        self.repeats = np.add.reduceat(repeats, begins) if len(begins) else repeats
        np.add.at(self.repeats, np.searchsorted(self.first, new, side="right") - 1, count - fresh)
        return np.sort(place[fresh])


def _restore(state: GroupState) -> tuple[Runs, int]:
    return (Runs(*state.get[:3]), state.get[3]) if state.exists else (Runs(), 0)


def _keep(state: GroupState, runs: Runs, version: int) -> None:
    state.update((runs.first.tolist(), runs.last.tolist(), runs.repeats.tolist(), version))


def first_arrivals(rows: DataFrame, offset: str, keys: list[str] = ()) -> DataFrame:
    """Rows of a stream whose ``offset`` has not arrived before within their ``keys``, whenever they come.

    Works on columns of text and whole numbers, of which only texts may be null. Filter afterwards: offsets left out before look like gaps.
    """

    columns = rows.columns

    def unseen(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        runs, version = _restore(state)
        for batch in batches:
            yield batch.iloc[runs.add(batch[offset].to_numpy() // LANES)][columns]
        _keep(state, runs, version)

    lanes = rows.withColumn("_lane", F.pmod(offset, F.lit(LANES)))
    return lanes.groupBy(*keys, "_lane").applyInPandasWithState(unseen, rows.schema, STATE, "append", GroupStateTimeout.NoTimeout)


def report_runs(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """All runs of a partition after a batch, as its next version."""
    runs, version = _restore(state)
    for batch in batches:
        runs.add(batch["kafka_offset"].to_numpy())
    _keep(state, runs, version + 1)
    yield pd.DataFrame({
        "kafka_partition": key[1], "version": version + 1, "first_offset": runs.first, "last_offset": runs.last, "repeats": runs.repeats, "topic": key[0],
    })


def topic_offsets_stream(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Follow messages (``topic, kafka_partition, kafka_offset``) and write the runs of offsets received so far."""
    places = messages.select("topic", "kafka_partition", "kafka_offset")
    runs = places.groupBy("topic", "kafka_partition").applyInPandasWithState(report_runs, RUNS, STATE, "append", GroupStateTimeout.NoTimeout)
    return start(runs, path, checkpoint, "topic", trigger)


def read_offset_runs(spark: SparkSession, path: str) -> DataFrame:
    """The latest runs of each partition: a row per run, with the rows that only repeated a message of it."""
    rows = spark.read.schema(RUNS).parquet(path)
    latest = rows.groupBy("topic", "kafka_partition").agg(F.max("version").alias("version"))
    return rows.join(latest, ["topic", "kafka_partition", "version"]).select("topic", "kafka_partition", "first_offset", "last_offset", "repeats")
