"""Interleave sources by target weight with a Pfair schedule.

Each source's documents are cut into blocks of equal bytes. Sources share the
slots by their exact weights; one that is used up leaves its share to the others.
This gives every block the slots between which it is due, and taking the earliest deadline
first keeps each source within two blocks of its target, however long the mix. What is
due by a slot follows from the weights alone, so Spark places the slots of
many periods in parallel. Sources too small for two slots a period take turns
by their own weights in a lane that has their summed weight.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.llm import tables
from daypulse.llm.runningtotals import running_totals

BLOCK_BYTES = 64 << 10
TEMPERATURE = 0.5
PERIOD = 2_000  # slots that one task places at a time
LEAST_SLOTS = 2  # a period, for a source with a lane of its own
SPANS = 256
REST = "(other sources)"

ENDS = 64  # steps per doubling, in which the ends of small sources are summed up
TURN_SPANS = 1_024  # ranges per doubling, in which their turns are sorted
UNIT = 1 << 20  # parts of a block


class Pace:
    """How many blocks of each lane are due by a slot.

    In turn ``v``, a source with weight ``w`` has had ``v * w`` blocks, or all. ``small``
    has the last turn, blocks and weight of groups of small sources, which share the last lane.
    """

    def __init__(self, blocks: Sequence[int], weights: Sequence[float], small: Sequence[tuple[float, int, float]] = ()):
        self.weights = np.array(weights, dtype=float)
        ends, n, w = (np.array(x, dtype=float) for x in (zip(*sorted(small)) if small else ((), (), ())))
        self.small_turns = np.concatenate([[0.0], ends])
        self.small_blocks = np.concatenate([[0.0], np.cumsum(n) + ends * (w.sum() - np.cumsum(w))])
        if small:
            self.small_blocks[-1] = n.sum()
        self.blocks = np.array([*blocks, int(n.sum())], dtype=np.int64)
        self.total = int(self.blocks.sum())
        self.turns = np.unique(np.concatenate([self.small_turns, self.blocks[:-1] / self.weights]))
        self.slots = np.array([self.due(v).sum() for v in self.turns])

    def due(self, turn: float) -> np.ndarray:
        own = np.minimum(turn * self.weights, self.blocks[:-1])
        return np.append(own, np.interp(turn, self.small_turns, self.small_blocks))

    def targets(self, slot: int) -> np.ndarray:
        """Blocks of each lane that are due before ``slot``, with fractions."""
        return self.due(np.interp(slot, self.slots, self.turns))


def let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with a name for a value, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def along(x: str, y: str, at: str) -> str:
    """SQL for the ``y`` of the pace's curve where its ``x`` is ``at``."""
    step = f"get(curve, k - 1).{y} + coalesce(({at} - get(curve, k - 1).{x}) * (get(curve, k).{y} - get(curve, k - 1).{y}) / (get(curve, k).{x} - get(curve, k - 1).{x}), 0D)"
    return let("k", f"size(filter(curve, c -> c.{x} <= {at}))", step)


def done(slot: str) -> str:
    """SQL for the targets before ``slot`` in whole blocks; what is rounded off goes on to the next lane."""
    own = f"CASE WHEN l.weight IS NULL THEN {along('slot', 'small', slot)} ELSE least(v * l.weight, l.blocks) END"
    parts = let("v", along("slot", "turn", slot), f"transform(lanes, l -> CAST(rint(({own}) * {UNIT}) AS BIGINT))")
    sums = f"transform(sequence(0, size(p)), i -> IF(i = size(p), {slot}, aggregate(slice(p, 1, i), 0L, (x, y) -> x + y) div {UNIT}))"
    return let("p", parts, let("s", sums, "transform(sequence(1, size(s) - 1), i -> s[i] - s[i - 1])"))


# Takes the earliest deadline among the blocks that are released, slot by slot.
TAKE_TURNS = f"""aggregate(sequence(1L, CAST(size(jobs) AS BIGINT)), named_struct('waiting', jobs, 'taken', slice(jobs, 1, 0)), (a, n) -> {let(
    "job",
    f"coalesce(array_min(filter(a.waiting, j -> j.release < number * {PERIOD} + n)), array_min(transform(a.waiting, j -> struct(j.release, j AS job))).job)",
    "named_struct('waiting', filter(a.waiting, j -> j.lane != job.lane OR j.place != job.place), 'taken', concat(a.taken, array(job)))",
)}).taken"""


def placed(spark: SparkSession, pace: Pace) -> DataFrame:
    """``number`` of the lane, ``place`` (its block) and ``slot`` of every block."""
    own = [(n, float(w), int(b)) for n, (w, b) in enumerate(zip(pace.weights, pace.blocks))]
    own.sort(key=lambda lane: lane[2] / lane[1])
    # The lane that lasts longest takes what is left of each period; small sources go first or last, so that they never step back.
    if pace.blocks[-1]:
        small = (len(own), None, int(pace.blocks[-1]))
        own = [small, *own] if own and own[-1][2] / own[-1][1] > pace.small_turns[-1] else [*own, small]
    curve = [(float(s), float(v), float(pace.due(v)[-1])) for s, v in zip(pace.slots, pace.turns)]
    plan = F.broadcast(spark.createDataFrame([(curve, own)], "curve array<struct<slot: double, turn: double, small: double>>, lanes array<struct<lane: int, weight: double, blocks: long>>"))
    periods = spark.range(-(-pace.total // PERIOD)).select(F.col("id").alias("number")).crossJoin(plan)
    first, last = done(f"(number * {PERIOD})"), done(f"least((number + 1) * {PERIOD}, {pace.total}L)")
    counts = periods.selectExpr("number", "lanes", f"{first} AS first", f"{last} AS last")
    shares = counts.selectExpr("number", "inline(arrays_zip(lanes, first, last))").where("last > first")
    blocks = shares.selectExpr("number", "lanes.lane", "lanes.weight", "explode(sequence(first, last - 1)) AS place").crossJoin(plan)

    def due(block: str) -> str:
        return f"IF(weight IS NULL, {along('small', 'slot', block)}, {let('v', f'{block} / weight', along('turn', 'slot', 'v'))})"

    # Slots are whole; a little slack keeps rounding errors from moving them by one.
    jobs = blocks.selectExpr("number", f"struct(ceil({due('(place + 1)')} - 1e-6D) AS deadline, lane, place, floor({due('place')} + 1e-6D) AS release) AS job")
    turns = jobs.groupBy("number").agg(F.collect_list("job").alias("jobs")).selectExpr("number AS period", f"posexplode({TAKE_TURNS}) AS (turn, job)")
    return turns.selectExpr("CAST(job.lane AS BIGINT) AS number", "job.place", f"period * {PERIOD} + turn AS slot")


def turns_of_small(small: DataFrame) -> DataFrame:
    """The blocks of small sources, each with its ``place`` among all of them."""
    shift = (F.pmod(F.xxhash64("lane"), F.lit(UNIT)) + 0.5) / UNIT  # so that equal sources do not all start at once
    blocks = small.select("lane", "weight", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    turns = blocks.withColumn("turn", (F.col("block") + shift) / F.col("weight")).withColumns({"span": F.floor(F.log2("turn") * TURN_SPANS), "one": F.lit(1)})
    return running_totals(turns, [], "span", [F.col("turn"), F.col("lane"), F.col("block")], "one").select("lane", "block", F.col("rows_before").alias("place"))


def block_slots(sources: DataFrame) -> DataFrame:
    """``lane, block, slot`` and target ``weight`` for ``sources`` (``lane, blocks, weight``)."""
    spark = sources.sparkSession
    total = sources.agg(F.sum("weight")).first()[0] or 1.0
    large = F.col("weight") * PERIOD >= total * LEAST_SLOTS
    own = sources.where(large).orderBy("lane").collect()
    small = sources.where(~large)
    last = F.ceil(F.log2(F.col("blocks") / F.col("weight")) * ENDS)
    ends = small.groupBy(last.alias("last")).agg(F.sum("blocks").alias("n"), F.sum("weight").alias("w")).collect()
    slots = placed(spark, Pace([r.blocks for r in own], [r.weight for r in own], [(2 ** (r["last"] / ENDS), r.n, r.w) for r in ends]))
    lanes = spark.createDataFrame([(n, r.lane) for n, r in enumerate(own)], "of long, lane string")
    out = slots.join(F.broadcast(lanes), F.col("number") == F.col("of")).select("lane", F.col("place").alias("block"), "slot")
    if ends:
        shared = slots.where(F.col("number") == len(own)).select("place", "slot")
        out = out.union(turns_of_small(small).join(shared, "place").select("lane", "block", "slot"))
    return out.join(sources.select("lane", (F.col("weight") / total).alias("weight")), "lane")


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, doc_id: str = "doc_id", text: str = "text",
    source: str = "source", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Give each document its slot in a mix that follows target weights.

    Returns ``doc_id, source, n_bytes, lane, block, slot, weight`` for every
    row; read in the order of ``slot``, the mix keeps to the weights until a
    source is used up, and leaves no document out. ``weight`` is the share of
    the source while all have documents left. Without ``weights``, a
    source's weight is the square root of its bytes, which lifts small
    sources. Null sources, and with given weights all without one, share
    a lane, weighted by the same rule (with given weights: by the smallest of them).
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    rows = tables.stable(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), size.alias("n_bytes")))
    lane, weight = F.coalesce("source", F.lit(REST)), F.pow(F.col("n").cast("double"), F.lit(TEMPERATURE))
    if weights is not None:
        own = {s: float(w) for s, w in weights.items() if w > 0}
        lane = F.when(F.col("source").isin(list(own)), F.col("source")).otherwise(REST)
        given = F.create_map(*[F.lit(x) for pair in own.items() for x in pair]) if own else F.lit(None).cast("map<string,double>")
        weight = F.coalesce(given[F.col("lane")], F.lit(min(own.values(), default=1.0)))
    rows = rows.withColumn("lane", lane).withColumn("span", F.pmod(F.xxhash64("doc_id"), F.lit(SPANS)))
    totals = rows.groupBy("lane").agg(F.sum("n_bytes").alias("n"))
    sources = tables.stable(totals.select("lane", (1 + F.floor((F.col("n") - 1) / block_bytes)).alias("blocks"), weight.alias("weight")))
    blocks = running_totals(rows, ["lane"], "span", [F.col("doc_id")], "n_bytes").withColumn("block", F.floor(F.col("bytes_before") / block_bytes))
    return blocks.join(block_slots(sources), ["lane", "block"]).select("doc_id", "source", "n_bytes", "lane", "block", "slot", "weight")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The slot of every document in a mix of all sources."""
    return mix_sources(tables.read(spark, tables_dir, "documents"))
